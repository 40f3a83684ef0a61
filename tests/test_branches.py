"""Conflicts between merged branches, against a plain walk over made-up histories."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tableguard.operators import branches
from tableguard.operators.branches import merge_conflicts
from tableguard.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def conflicts(spark, parents: dict, tables: dict):
    """`parents` lists each commit's parents; `tables` the tables that its one script alters."""
    links = [(c, i + 1, p) for c, ps in parents.items() for i, p in enumerate(ps)]
    files = [(i, 1, c, "p", "\n".join(f"ALTER TABLE {t} ADD COLUMN x INT;" for t in ts), 1, T0) for i, (c, ts) in enumerate(tables.items())]
    rows = merge_conflicts(  # every row twice, as redelivered
        spark.createDataFrame(links * 2, SCHEMAS["commit_parents"]), spark.createDataFrame(files * 2, SCHEMAS["migration_files"])).collect()
    assert len(rows) == len({(r.commit_id, r.table_name) for r in rows})
    return {(r.commit_id, r.table_name): (r.n_sides, r.n_statements) for r in rows}


def plain_walk(parents: dict, tables: dict):
    def history(commit):
        seen, open_ = {commit}, [commit]
        while open_:
            new = set(parents.get(open_.pop(), ())) - seen
            seen |= new
            open_ += new
        return seen

    found = {}
    for merge, ps in parents.items():
        behind = [history(p) for p in set(ps)]
        times = Counter(c for h in behind for c in h)
        sides = [Counter(t.lower() for c in h if times[c] == 1 for t in tables.get(c, ())) for h in behind]
        for table in set().union(*sides):
            counts = [s[table] for s in sides if s[table]]
            if len(counts) > 1:
                found[merge, table] = (len(counts), sum(counts))
    return found


def test_only_changes_since_the_branches_parted_conflict(spark):
    parents = {"b": ["a"], "c": ["a"], "m": ["b", "c"], "d": ["c"], "n": ["m", "d"]}
    tables = {"a": ["t"], "b": ["T", "u"], "c": ["t", "t"], "m": ["u"], "d": ["u"]}
    assert conflicts(spark, parents, tables) == {("m", "t"): (2, 3), ("n", "u"): (2, 3)}


def test_random_histories_equal_a_plain_walk(spark):
    rng = random.Random(5)
    parents, tables = {}, {}
    for i in range(160):
        known = range(max(0, i - 12), i)
        n = min(len(known), rng.choice([1, 1, 1, 2, 2, 3]) if i % 50 else 0)  # a new root now and then
        if n:
            parents[f"c{i}"] = [f"c{p}" for p in rng.sample(known, n)]
        tables[f"c{i}"] = rng.choices(["t", "U", "v", "w"], k=rng.randrange(3))
    expected = plain_walk(parents, tables)
    assert len(expected) > 20
    assert conflicts(spark, parents, tables) == expected


def test_many_merged_branches_do_not_multiply(spark, monkeypatch):
    parents, tables, trunk = {}, {}, "t0"
    for i in range(1, 121):
        parents |= {f"b{i}": [trunk], f"t{i}": [trunk], f"m{i}": [f"t{i}", f"b{i}"]}
        tables |= {f"b{i}": ["a"], f"t{i}": ["a"]}
        trunk = f"m{i}"
    sizes, written = [], branches.written

    def counted(rows):
        rows = written(rows)
        sizes.append(rows.count())
        return rows

    monkeypatch.setattr(branches, "written", counted)
    assert conflicts(spark, parents, tables) == {(f"m{i}", "a"): (2, 2) for i in range(1, 121)}
    assert max(sizes) <= 4 * len(parents)


def test_empty_and_circular_histories(spark):
    assert conflicts(spark, {"b": ["a"]}, {"a": ["t"]}) == {}
    with pytest.raises(ValueError, match="cycle"):
        conflicts(spark, {"a": ["b"], "b": ["a"]}, {"a": ["t"]})
