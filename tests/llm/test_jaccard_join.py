"""Links and components against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re
import string

import numpy as np
import pytest

from tableguard.llm.components import connected_components
from tableguard.llm.jaccard_join import link_documents, search

SCHEMA = "doc_id BIGINT, text STRING, node INT"


def plain_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain_components(rows):
    sets, root = {i: plain_set(t) for i, t in rows}, {i: i for i, _ in rows}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def corpus():
    rng = random.Random(11)
    word = lambda: rng.choice(string.ascii_letters[:30]) * rng.randint(1, 3)
    shared = [word() for _ in range(60)]
    rows = [None, "", " \n", "A b", "a  B", "a c", "é É", "É é", "a b c d", "a b c d e", "a b c d e f"]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(6, 150))]
        rows.append(" ".join(base))
        for _ in range(rng.randint(0, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
        rows.append(" ".join(base[:rng.randint(5, 20)] + shared))
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("block", [2000, 7])
def test_components_equal_comparing_all_pairs(spark, block):
    rows = corpus()
    out = link_documents(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), block=block).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == plain_components(rows)


def test_odd_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(40_000))
    rows = [(7, long_text), (5, long_text + " end"), (None, long_text), (9, None), (None, None), (9, None), (3, "x y"), (3, "x y")]
    out = link_documents(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)).collect()
    assert sorted([tuple(r) for r in out], key=str) == sorted(
        [(7, 39_996, 5), (5, 39_997, 5), (None, 39_996, 5), (9, 0, 9), (9, 0, 9), (None, 0, None), (3, 1, 3), (3, 1, 3)], key=str)
    assert link_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_text_without_any_id_links_others(spark):
    text = lambda n: " ".join(f"w{i}" for i in range(n))
    rows = [(5, text(100)), (None, text(115)), (None, text(115)), (9, text(140))]  # the first and last share 96 of 136
    out = link_documents(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)).collect()
    assert sorted([tuple(r) for r in out], key=str) == sorted([(5, 96, 5), (None, 111, 5), (None, 111, 5), (9, 136, 5)], key=str)


def test_search_finds_each_link():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50))) for _ in range(120)]
    root = np.arange(120)
    for a, b in itertools.combinations(range(120), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            root[root == max(root[a], root[b])] = min(root[a], root[b])
    assert (search(np.arange(120), sets, 75) == root).all()


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 40)] + [(3, 3), (50, 51), (51, 50)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a LONG, b LONG")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, *range(20, 40)]}, 3: 3, 50: 50, 51: 50}
