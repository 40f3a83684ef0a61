"""Boilerplate lines go from all documents but the first."""

from __future__ import annotations

import random
from collections import defaultdict

from tableguard.llm.line_dedup import remove_boilerplate

SCHEMA = "doc_id BIGINT, text STRING, source STRING, _Row INT, drop INT, Kept INT"
SHARED = "All rights are reserved here"


def cleaned(spark, rows, **options):
    out = remove_boilerplate(spark.createDataFrame([(*r, 7, 8, 9) for r in rows], SCHEMA), **options)
    assert out.columns == ["doc_id", "text", "source", "_Row", "drop", "Kept", "n_lines", "n_removed"]
    found = out.collect()
    assert all((r._Row, r.drop, r.Kept) == (7, 8, 9) for r in found)
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_removed) for r in found), key=str)


def test_a_line_on_enough_sites_stays_in_its_first_document_only(spark):
    rows = [(i, f"own text number {i}\n {SHARED}\nend of {i} it is", f"site{i}") for i in range(12)]
    got = cleaned(spark, rows, min_sites=12)
    assert [g for g in got if g[3] == 0] == [(0, rows[0][1], 3, 0)]
    assert all(g[1] == f"own text number {g[0]}\nend of {g[0]} it is" and g[3] == 1 for g in got if g[0])
    assert all(g[3] == 0 for g in cleaned(spark, rows, min_sites=13))


def test_copies_on_one_site_and_short_lines_stay(spark):
    rows = [(i, f"{SHARED}\nyes", "one") for i in range(30)] + [(100 + i, "yes\nno doubt", f"s{i}") for i in range(30)]
    assert all(g[3] == 0 for g in cleaned(spark, rows, min_sites=5))


def test_short_lines_in_many_documents_go(spark):
    rows = [(i, f"own text number {i}\nRead  more\nNext\n}}\n", f"s{i % 12}") for i in range(100)]
    got = cleaned(spark, rows)
    assert [g for g in got if g[3] == 0] == [(0, rows[0][1], 5, 0)]
    assert all(g[1] == f"own text number {g[0]}\n}}\n" and g[3] == 2 for g in got if g[0])
    assert all(g[3] == 0 for g in cleaned(spark, rows[:99]))


def test_a_long_line_needs_few_sites_and_a_short_one_ten(spark):
    rows = [(i, f"own text number {i}\n{SHARED}\nAll rights reserved", f"s{i}") for i in range(10)]
    assert [g[3] for g in cleaned(spark, rows)] == [0] + [2] * 9
    assert [g[3] for g in cleaned(spark, rows[:9])] == [0] + [1] * 8
    assert [g[3] for g in cleaned(spark, rows[:4])] == [0, 1, 1, 1]
    assert [g[3] for g in cleaned(spark, rows[:3])] == [0, 0, 0]


def test_the_threshold_is_exact_near_it_and_holds_far_above(spark):
    rows = [(1000 * k + i, f"line of group {k} here", f"s{i}") for k, n in enumerate((9, 10, 11, 400)) for i in range(n)]
    removed = {}
    for doc, _, _, n in cleaned(spark, rows, min_sites=10):
        removed[doc // 1000] = removed.get(doc // 1000, 0) + n
    assert removed == {0: 0, 1: 9, 2: 10, 3: 399}


def test_odd_rows(spark):
    assert cleaned(spark, []) == []
    rows = [(i, SHARED, f"s{i}") for i in range(5)] + [(9, None, "s1"), (None, SHARED, "s2"), (8, SHARED, None), (8, SHARED, None)]
    got = cleaned(spark, rows, min_sites=5)
    assert (9, None, 1, 0) in got and (0, SHARED, 1, 0) in got
    assert [g for g in got if g[3]] == sorted([(i, "", 1, 1) for i in (1, 2, 3, 4, 8, 8, None)], key=str)


def test_rows_without_an_id_keep_what_they_alone_hold(spark):
    assert all(g[3] == 0 for g in cleaned(spark, [(None, SHARED, f"s{i}") for i in range(6)]))


def test_equals_a_plain_search(spark):
    rng = random.Random(4)
    line = lambda: " ".join(f"w{rng.randint(0, 3)}" for _ in range(rng.randint(0, 7)))
    pool = [line() for _ in range(60)]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 9))), f"s{rng.randint(0, 13)}") for i in range(150)]
    sites, first, docs = defaultdict(set), {}, defaultdict(set)
    for i, text, site in rows:
        for x in text.split("\n"):
            sites[x].add(site)
            docs[x].add(i)
            first.setdefault(x, i)
    need = {x: 4 if len(x.split()) >= 5 else 10 for x in sites}
    gone = {x for x in sites if x and len(sites[x]) >= need[x] and (len(x.split()) > 2 or len(docs[x]) >= 100)}
    want = [(i, "\n".join(x for x in t.split("\n") if x not in gone or first[x] == i)) for i, t, _ in rows]
    assert [(i, t) for i, t, *_ in sorted(cleaned(spark, rows))] == want and len(gone) > 5


def test_long_texts_of_shared_lines(spark):
    text = "\n".join(f"line {i} of a long list" for i in range(30_000))
    got = cleaned(spark, [(i, text, f"s{i}") for i in range(5)])
    assert [g[2:] for g in got] == [(30_000, 0)] + [(30_000, 30_000)] * 4
