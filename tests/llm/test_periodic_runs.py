"""Runs of repeated words against a plain search over all periods."""

from __future__ import annotations

import random
import time

import pytest

from tableguard.llm.periodic_runs import collapse_runs, runs, text_runs


def plain_runs(s, min_length, min_repeats):
    """Every maximal stretch of each period, smallest period first."""
    n, found = len(s), {}
    for p in range(1, n // min_repeats + 1):
        i = 0
        while i < n - p:
            j = i
            while j < n - p and s[j] == s[j + p]:
                j += 1
            length = j - i + p
            if length >= max(min_length, min_repeats * p) and (i, length) not in found:
                found[i, length] = p
            i = j + 1
    return sorted((i, length, p) for (i, length), p in found.items())


def strings(rng):
    yield from ([1] * n for n in range(1, 9))
    for _ in range(250):
        yield [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(1, 60))]
    for _ in range(150):  # words repeated and joined, so that runs touch and overlap
        s = []
        for _ in range(rng.randint(1, 4)):
            s += [rng.randint(1, 3) for _ in range(rng.randint(1, 6))] * rng.randint(1, 7)
            del s[len(s) - rng.randint(0, 2):]
        yield s or [1]


@pytest.mark.parametrize(("min_length", "min_repeats"), [(2, 2), (6, 3), (24, 3)])
def test_all_runs_are_found(min_length, min_repeats):
    for s in strings(random.Random(min_length)):
        want = plain_runs(s, min_length, min_repeats)
        assert list(map(tuple, runs(s, min_length, min_repeats).tolist())) == want, s
        assert list(map(tuple, text_runs([b"%d" % x for x in s], min_length, min_repeats).tolist())) == want, s


def test_runs_inside_prose(spark):
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randint(0, 400)}" for _ in range(n)]
    texts = []
    for _ in range(40):
        words = prose(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            words += prose(rng.randint(1, 12)) * rng.randint(2, 9) + prose(rng.randint(0, 40))
        texts.append(words)
    df = spark.createDataFrame([(i, "\t ".join(w), "own") for i, w in enumerate(texts)], "doc_id INT, text STRING, runs STRING")
    found = 0
    for row in collapse_runs(df.repartition(3)).collect():
        words = texts[row.doc_id]
        want = plain_runs(words, 24, 3)
        dropped = {i for start, length, p in want for i in range(start + p, start + length)}
        assert list(map(tuple, row.runs)) == want
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        found += len(want)
    assert found > 20


def test_long_text_takes_time_in_proportion():
    words = [b"%d" % (i % 7001) for i in range(60_000)]
    begun = time.monotonic()
    assert text_runs(words, 24, 3).tolist() == [[0, 60_000, 7001]]
    assert text_runs([b"a"] * 60_000, 24, 3).tolist() == [[0, 60_000, 1]]
    assert time.monotonic() - begun < 30


def test_odd_rows(spark):
    repeated = "la " * 30
    rows = [(None, None), (1, ""), (1, ""), (2, " \n"), (None, repeated), (None, repeated), (3, "no\u00a0break " * 24)]
    out = collapse_runs(spark.createDataFrame(rows, "doc_id INT, text STRING")).collect()
    assert sorted((str(r.doc_id), r.collapsed, list(map(tuple, r.runs))) for r in out) == sorted([
        ("None", "", []), ("1", "", []), ("1", "", []), ("2", "", []), ("None", "la", [(0, 30, 1)]), ("None", "la", [(0, 30, 1)]),
        ("3", "no\u00a0break", [(0, 24, 1)])])
    assert collapse_runs(spark.createDataFrame([], "doc_id INT, text STRING")).collect() == []
