"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random
import unicodedata
from array import array

import pytest

from tableguard.llm import bpe
from tableguard.llm.bpe import Encoder, decode_documents, encode_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def spec():
    with open(FILE, encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def texts() -> list[str]:
    rng = random.Random(3)
    made = ["", " \n\t", "It's 10 o'clock, isn't IT?!?", "é é É ΣΑΣ ΌΣΟΣ İstanbul ß ﬁ", "a<|endoftext|>b <|startoftext|>",
            "<|ENDOFTEXT|> <|endoftext", "\x1c\x1d\x85\xa0 ​x\x00y﻿", "日本語のテキスト 한국어 👩‍👩‍👧 ١٢٣ ½", "aaaa" * 60, "-" * 333, "'s'ss 't''t 'LL"]
    letters = "aabeehhinnorstttwy'é,. \n0A"
    made += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(300)]
    made += ["".join(chr(rng.choice([rng.randrange(32, 0x500), rng.randrange(0x1E00, 0x3100), rng.randrange(0x1F300, 0x1F700)]))
                     for _ in range(60)) for _ in range(150)]
    return ["".join(c for c in t if unicodedata.category(c) != "Cn") for t in made]


def test_ids_equal_the_library(spec, library):
    made = texts()
    want = [e.ids for e in library.encode_batch(made, add_special_tokens=False)]
    for text, ids, expected in zip(made, Encoder(spec).encode(made), want, strict=True):
        assert array("i", ids).tolist() == expected, text


def test_words_met_again_are_learnt_once(spec, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 3)
    encoder, learnt = Encoder(spec), []
    learn = encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda words: learnt.extend(words) or learn(words))
    found = [[*encoder.encode([f"common words again {rare}"])] for rare in ("first", "second", "third")]
    assert learnt.count("common") == learnt.count("again") == 1
    assert found[2] == [*Encoder(spec).encode(["common words again third"])]


def test_documents_round_trip(spark, spec, library):
    rows = [(i, t, 1) for i, t in enumerate(texts())] + [(None, None, 2), (3, "a copy", 3), (3, "a copy", 3), (9, "long " * 50_000, 4)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, token_ids INT")
    out = decode_documents(encode_documents(df, spec), spec, ids="token_ids_").collect()
    assert len(out) == len(rows)
    for r in out:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids_ == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    assert encode_documents(df.limit(0), spec).collect() == []
