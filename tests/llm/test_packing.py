"""Packed sequences against the tokens of every document."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tableguard.llm.packing import first_cuts, pack_documents, packed, sequences

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id BIGINT, text STRING, start STRING"


@pytest.fixture(scope="module")
def ranks():
    with open(f"{FOLDER}/byte_bpe_50k.tiktoken", encoding="ascii") as f:
        return f.read()


def check(pieces, want, capacity, padding):
    """Every token of `want` is in exactly one piece, and sequences are as full as promised."""
    docs, filled = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0 and p.doc_tokens == len(want[p.doc_id])
        docs[p.doc_id].append((p.start, ids))
        filled[p.sequence_id].append((p.offset, p.length))
    assert {d: [i for _, ids in sorted(parts) for i in ids] for d, parts in docs.items()} == want
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity and (capacity - at <= padding or at & (at - 1) == 0)


def test_tokens_equal_those_of_the_tokenizers_library(spark, ranks):
    rng = random.Random(3)
    pool = [*map(chr, range(256)), *"\u0085  　中각́😀", "<|endoftext|>", " the", "'s", "  ", "\r\n"]
    texts = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "x" * 20000, "long text " * 9000]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    plain = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    pieces = pack_documents(df, ranks)
    check(pieces.collect(), want, 1024, 8)
    joined = sequences(pieces, pad_id=7).collect()
    assert sum(r.length for r in joined) == sum(map(len, want.values()))
    for r in joined:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == (r.length if r.length & (r.length - 1) == 0 else 1024) and (ids[r.length:] == 7).all()


@pytest.mark.parametrize(("capacity", "padding"), [(1024, 8), (1024, 0), (64, 3), (100, 1), (1, 0)])
def test_sequences_are_full(capacity, padding):
    rng = random.Random(capacity)
    docs = [(i, np.arange(rng.randint(1, 3 * capacity))) for i in range(500)]
    seen, short = defaultdict(int), 0
    for pieces in packed(docs, capacity, padding):
        n = sum(len(ids) for _, _, ids, _ in pieces)
        assert n <= capacity and (capacity - n <= padding or n & (n - 1) == 0)
        short += capacity - n > padding
        for doc, start, ids, total in pieces:
            assert ids[0] == start and total == len(docs[doc][1])
            seen[doc] += len(ids)
    assert [seen[i] for i, _ in docs] == [len(ids) for _, ids in docs]
    assert short <= capacity.bit_length()


@pytest.mark.parametrize("padding", [0, 8])
def test_documents_are_cut_as_little_as_the_classes_allow(padding):
    sizes = [s for s in range(1, 257) if 256 % s <= padding]
    fewest, reached = {0: 0}, {0}
    while len(fewest) < 256:  # breadth first: all lengths that one more piece makes
        reached = {n + s for n in reached for s in sizes if n + s < 256} - fewest.keys()
        fewest |= dict.fromkeys(reached, max(fewest.values()) + 1)
    first = first_cuts(256, padding)
    count = lambda n: 1 + count(n - int(first[n])) if n else 0
    assert {n: count(n) for n in range(256)} == fewest


def test_repeated_rows_and_missing_ids(spark, ranks):
    df = spark.createDataFrame([(None, "a b", None)] * 3 + [(1, "a b", "x")] * 2, SCHEMA).coalesce(1)
    pieces = pack_documents(df, ranks).collect()
    assert sum(p.length for p in pieces) == 15 and {p.doc_id for p in pieces} == {None, 1}


def test_empty_table(spark, ranks):
    assert pack_documents(spark.createDataFrame([], SCHEMA), ranks).collect() == []
