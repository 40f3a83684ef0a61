"""Token sequences of one length, filled with documents and almost no padding."""

from __future__ import annotations

import base64
from collections import defaultdict
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split of texts before byte-pair merges that the 50k byte-level vocabularies were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def encoding(ranks: str):
    """The encoder for a vocabulary given as lines of base64 token and id."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "given", pat_str=PATTERN, mergeable_ranks={base64.b64decode(token): int(i) for token, i in pairs}, special_tokens=END_OF_TEXT)


@lru_cache(maxsize=1)
def first_cuts(capacity: int, padding: int) -> np.ndarray:
    """For each length below the capacity, the first piece of its shortest division into pieces.

    A piece is as long as a class allows: `k` pieces of class `k` leave at
    most `padding` tokens of a sequence free. Pieces of one token always do.
    """
    sizes = np.array([s for s in range(capacity, 0, -1) if capacity % s <= padding])
    pieces, first = np.zeros(capacity, np.int64), np.zeros(capacity, np.int64)
    for n in range(1, capacity):
        fits = sizes[sizes <= n]
        best = np.argmin(pieces[n - fits])
        pieces[n], first[n] = pieces[n - fits[best]] + 1, fits[best]
    return first


def packed(texts, capacity: int, padding: int):
    """Sequences as lists of `(document, start, ids, length of the document)`, from `(document, ids)` pairs.

    Class `k` takes pieces longer than `capacity / (k + 1)` and up to
    `capacity / k`, and `k` of them fill a sequence, whichever they are. What
    is left in unfinished sequences at the end, less than one for each class,
    is cut again: into full sequences, then into ones as long as a power of two.
    """
    first, classes = first_cuts(capacity, padding), defaultdict(list)
    for doc, ids in texts:
        at = 0
        while at < len(ids):
            left = len(ids) - at
            size = capacity if left >= capacity else int(first[left])
            k = capacity // size
            classes[k].append((doc, at, ids[at:at + size], len(ids)))
            if len(classes[k]) == k:
                yield classes.pop(k)
            at += size
    rest = [piece for k in sorted(classes) for piece in classes[k]]
    total, sequence, room = sum(len(p[2]) for p in rest), [], 0
    for doc, at, ids, n in rest:
        while len(ids):
            room = room or (capacity if total >= capacity else 1 << (total.bit_length() - 1))
            piece, ids = ids[:room], ids[room:]
            sequence.append((doc, at, piece, n))
            at, room, total = at + len(piece), room - len(piece), total - len(piece)
            if not room:
                yield sequence
                sequence = []


def pack_documents(
    docs: DataFrame, ranks: str, capacity: int = 1024, end_id: int = 0, padding: int = 8, text: str = "text", doc_id: str = "doc_id",
) -> DataFrame:
    """All tokens of `docs` in sequences of `capacity`, as pieces:
    `doc_id, start, length, ids, doc_tokens, sequence_id, offset`.

    A document is its tokens and then `end_id`, which alone stands for a null
    or empty text. It is cut into as few pieces as fit the classes (`packed`); `start`
    counts its tokens before the piece, `offset` the sequence's. `ids` are
    little-endian 32-bit numbers. A full sequence holds at most `padding`
    tokens less than `capacity`, any other has the length of a power of two.

    Every task fills its own sequences, so nothing is shuffled, and a task
    holds less than one sequence per class. Pieces of a sequence come from one
    task: write the result once instead of computing it twice if the order of
    `docs` may change in between. Equal rows and rows without an id are packed
    like others; other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def pack(batches):
        import pyarrow as pa

        encoder, doc_type = encoding(ranks), None

        def documents():
            nonlocal doc_type
            for batch in batches:
                doc_type = batch.schema.types[0]
                for doc, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    ids = encoder.encode_to_numpy(value or "", allowed_special="all")
                    yield doc, np.append(ids, end_id).astype("<u4")

        rows, number = [], TaskContext.get().partitionId() << 33

        def batch():
            doc, start, ids, n, sequence, offset = zip(*rows, strict=True)
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc, doc_type), "start": start, "length": [len(i) for i in ids], "ids": [i.tobytes() for i in ids],
                "doc_tokens": n, "sequence_id": sequence, "offset": offset})

        for pieces in packed(documents(), capacity, padding):
            offset = 0
            for doc, start, ids, n in pieces:
                rows.append((doc, start, ids, n, number, offset))
                offset += len(ids)
            number += 1
            if len(rows) >= 4096:
                yield batch()
                rows = []
        if rows:
            yield batch()

    return texts.mapInArrow(
        pack, f"doc_id {texts.schema[0].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame, capacity: int = 1024, pad_id: int = 0) -> DataFrame:
    """`sequence_id, length, ids` with the pieces of each sequence joined.

    Sequences are padded with `pad_id` to `capacity`, except those whose
    length is a power of two.
    """
    joined = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    full = F.rpad(ids, F.lit(4 * capacity), F.lit(int(pad_id).to_bytes(4, "little")))
    return joined.select("sequence_id", "length", F.when(F.bit_count("length") == 1, ids).otherwise(full).alias("ids"))
