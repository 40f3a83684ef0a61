"""Byte-pair encoding of whole documents, with the work for shared word prefixes done once.

Tokenizer files of the `tokenizers` library are read as they are: lower-casing
BPE with an end-of-word mark and no decoder. What counts as a letter or digit
follows the installed `regex` package, which may know a newer Unicode version
than the library; the two agree on every character up to Unicode 15.1.
"""

from __future__ import annotations

import gc
import json
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tableguard.llm.text import free_name

END = "</w>"
CHUNK_WORDS = 200_000  # words looked at together; bounds a task's memory, not the result
CACHED_WORDS = 150_000


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(tokenizer)


def _byte_letters() -> list[str]:
    """The visible letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Encoder:
    """Encodes words by the last token of each of their prefixes.

    A byte-pair encoding is right exactly when every two neighbouring tokens
    are, so the encoding of a prefix is that of a shorter prefix plus one last
    token that fits behind it. Words are visited in sorted order, which is
    the depth-first order of their trie: what a word shares with the one
    before is still on the stack.
    """

    def __init__(self, tokenizer: str):
        import regex

        spec = json.loads(tokenizer)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != END or spec.get("decoder"):
            raise ValueError("expected a BPE tokenizer with word ends and without a decoder")
        self.vocab: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        # By the last three letters: the lengths, longest first, of tokens with that end.
        self.inner = self._lengths([t for t in self.vocab if not t.endswith(END)])
        self.final = self._lengths([t.removesuffix(END) for t in self.vocab if t.endswith(END)])
        self.strings = {i: t for t, i in self.vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: t for t, i in self.special.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        self.letters = _byte_letters()
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}  # the ids of a word, four bytes each

    @staticmethod
    def _lengths(tokens: list[str]) -> Callable[[str], tuple[int, ...]]:
        known = defaultdict(set)
        for t in tokens:
            known[t[-3:]].add(len(t))

        @cache
        def lengths(end: str) -> tuple[int, ...]:
            return tuple(sorted(set().union(*[known.get(end[k:], ()) for k in range(len(end))]), reverse=True))

        return lengths

    def pieces(self, text: str | None) -> list[str]:
        """The words of a text in normal form, and its special tokens as they are."""
        if not text:
            return []
        if self.split_special and any(s in text for s in self.special):
            parts = self.split_special.split(text)
            return [*chain.from_iterable([p] if p in self.special else self.pieces(p) for p in parts)]
        # Capital sigma becomes the same letter everywhere, also at a word's end.
        return self.find_words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def merged(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair merging, the lowest rank first; for pairs of tokens only."""
        rank, none = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, none) for pair in zip(symbols, symbols[1:], strict=False)]
        while ranks and (lowest := min(ranks)) < none:
            i = ranks.index(lowest)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), none)
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), none)
        return symbols

    def fit(self, left: str, right: str) -> bool:
        """Whether `right` stays a token of its own behind `left` (nothing at a word's start)."""
        known = self.fits.get((left, right))
        if known is None:
            body = right.removesuffix(END)
            tail = [*body[:-1], body[-1] + END] if body != right else [*body]
            if len(self.fits) > 1_000_000:
                self.fits.clear()
            known = self.fits[left, right] = self.merged([*left, *tail]) == ([left, right] if left else [right])
        return known

    def learn(self, words: set[str]) -> None:
        """Encode distinct words in one walk over their trie."""
        spelled = sorted(("".join([self.letters[b] for b in w.encode()]), w) for w in words)
        vocab, fit, inner, final = self.vocab, self.fit, self.inner, self.final
        before = ""
        last = [""]  # last[i]: the last token of the first i letters of the word at hand
        for s, word in spelled:
            shared, most = 0, min(len(before), len(s) - 1, len(last) - 1)
            while shared < most and before[shared] == s[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(s)):
                for n in inner(s[max(0, end - 3):end]):
                    token = s[end - n:end] if n <= end else ""
                    if token in vocab and fit(last[end - n], token):
                        last.append(token)
                        break
                else:
                    raise ValueError(f"no token ends the prefix {s[:end]!r}")
            tokens, end = [], len(s)
            for n in final(s[-3:]):
                token = s[-n:] + END
                if n <= end and token in vocab and fit(last[end - n], token):
                    tokens.append(vocab[token])
                    end -= n
                    break
            while end:
                tokens.append(vocab[last[end]])
                end -= len(last[end])
            self.known[word] = array("i", reversed(tokens)).tobytes()
            before = s

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Token ids of each text, four bytes each, learning the new words of many texts together."""
        waiting: list[list[str]] = []
        held = 0
        for text in texts:
            waiting.append(self.pieces(text))
            held += len(waiting[-1])
            if held >= CHUNK_WORDS:
                yield from self._ids(waiting)
                waiting, held = [], 0
        yield from self._ids(waiting)

    def _ids(self, texts: list[list[str]]) -> Iterator[bytes]:
        distinct = set(chain.from_iterable(texts))
        if len(self.known) > CACHED_WORDS:
            # Words met again stay, so that those in many texts are not learnt over and over.
            self.known = {w: self.known[w] for w in distinct & self.known.keys()}
        # No word can look like a special token, since letters and signs never share a word.
        self.known |= {s: array("i", [i]).tobytes() for s, i in self.special.items()}
        self.learn(distinct - self.known.keys())
        known = self.known
        for words in texts:
            yield b"".join([known[w] for w in words])


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids", free: bool = False) -> DataFrame:
    """`docs` with the token ids of each whole `text` in the new column `ids`.

    `tokenizer` is the content of a tokenizer file; it travels to the tasks
    with the code. A null or blank text has no tokens. No row leaves its task,
    so nothing is shuffled. Tasks of one Python worker share the words they
    learnt; with `free` each task gives that memory back, for the stages after it.
    """
    ids = free_name(docs, ids)

    def run(batches):
        import pyarrow as pa

        encoder = _encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [*encoder.encode(part.column(text).to_pylist())]
                ends = np.cumsum([0, *map(len, rows)]) // 4
                values = pa.array(np.frombuffer(b"".join(rows), np.int32))
                found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, ids])
        if free:
            del encoder
            _encoder.cache_clear()
            gc.collect()

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_documents(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """`docs` with the text that the token ids stand for: without a decoder, the
    tokens as the vocabulary spells them, joined by single spaces."""
    text = free_name(docs, text)

    def run(batches):
        import pyarrow as pa

        known = _encoder(tokenizer).strings
        strings = np.array([known.get(i, "") for i in range(max(known) + 1)], dtype=object)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = part.column(ids).fill_null([])
                tokens = strings[lists.flatten().to_numpy()].tolist()
                ends = np.cumsum([0, *lists.value_lengths().to_pylist()]).tolist()
                found = [" ".join(tokens[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], names=[*part.schema.names, text])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(text, T.StringType())]))
