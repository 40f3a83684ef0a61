"""Rehearsed migrations on made-up scripts, against running them one after the other."""

from __future__ import annotations

import datetime as dt
import random

from tableguard.operators import rehearsal
from tableguard.operators.rehearsal import first_failures

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def rehearse(spark, scripts: list[list[str]], live: list[str]):
    """`scripts` run in order; every other one belongs to a second repository with the same tables."""
    rows = [(i % 2, T0 + dt.timedelta(hours=i), i, n + 1, s) for i, stmts in enumerate(scripts) for n, s in enumerate(stmts)]
    statements = spark.createDataFrame(rows, "repo_id BIGINT, committed_at TIMESTAMP, script_id BIGINT, stmt_no INT, statement STRING")
    tables = spark.createDataFrame([(r, t) for r in (0, 1) for t in live], "repo_id BIGINT, table_name STRING")
    return {r.script_id: (r.stmt_no, r.reason, r.table_name) for r in first_failures(statements, tables).collect()}


def for_one(scripts):
    return [s for script in scripts for s in (script, [])]


def test_each_kind_of_statement(spark):
    cases = [
        (["CREATE TABLE a (x INT);"], (1, "EXISTS", "a")),
        (["CREATE TABLE IF NOT EXISTS a (x INT);", "create or replace table `A` (x INT);"], None),
        (["DROP TABLE IF EXISTS gone;", "DROP TABLE gone;"], (2, "MISSING", "gone")),
        (["ALTER TABLE gone RENAME TO a;"], (1, "MISSING", "gone")),
        (["ALTER TABLE a RENAME TO b;"], (1, "EXISTS", "b")),
        (["ALTER TABLE a RENAME TO a;"], (1, "EXISTS", "a")),
        (["ALTER TABLE a ADD COLUMN y INT;", "TRUNCATE TABLE `Gone`;"], (2, "MISSING", "gone")),
        (["INSERT INTO a VALUES (1);", "DELETE FROM gone;"], (2, "MISSING", "gone")),
        (["DROP TABLE other.gone;", "ALTER TABLE gone RENAME TO other.b;", "CREATE VIEW a AS SELECT 1;", "SELECT * FROM gone;"], None),
    ]
    found = rehearse(spark, for_one([stmts for stmts, _ in cases]), ["a", "b"])
    assert found == {2 * i: outcome for i, (_, outcome) in enumerate(cases) if outcome}


def test_statements_after_a_failure_change_nothing(spark):
    scripts = [["DROP TABLE gone;", "CREATE TABLE t (x INT);"], ["CREATE TABLE u (x INT);", "DROP TABLE t;", "DROP TABLE u;"], ["TRUNCATE TABLE u;"]]
    assert rehearse(spark, for_one(scripts), ["a"]) == {0: (1, "MISSING", "gone"), 2: (2, "MISSING", "t")}


def test_failures_that_follow_from_each_other_take_few_rounds(spark, monkeypatch):
    # Every other script stops, since the one before it made its first table.
    scripts = [[f"CREATE TABLE t{i} (x INT);", f"CREATE TABLE t{i + 1} (x INT);"] for i in range(30)]
    rounds, written = [], rehearsal.written
    monkeypatch.setattr(rehearsal, "written", lambda rows: rounds.append(1) or written(rows))
    assert rehearse(spark, for_one(scripts), ["a"]) == {2 * i: (1, "EXISTS", f"t{i}") for i in range(1, 30, 2)}
    assert len(rounds) < 10


def test_blocks_hand_on_their_tables(spark, monkeypatch):
    monkeypatch.setattr(rehearsal, "BLOCK", 3)
    test_random_scripts_equal_a_plain_run(spark)


def test_random_scripts_equal_a_plain_run(spark):
    rng, names = random.Random(3), "abcde"
    scripts = []
    for _ in range(120):
        make = lambda: rng.choice([
            ("CREATE", rng.choice(names), None), ("DROP", rng.choice(names), None), ("RENAME", rng.choice(names), rng.choice(names))])
        scripts.append([make() for _ in range(rng.randrange(4))])
    text = {"CREATE": "CREATE TABLE {} (x INT);", "DROP": "DROP TABLE {};", "RENAME": "ALTER TABLE {} RENAME TO {};"}
    have, expected = {0: {"a", "b"}, 1: {"a", "b"}}, {}
    for i, script in enumerate(scripts):
        tables = have[i % 2]
        for no, (kind, a, b) in enumerate(script, 1):
            makes = a if kind == "CREATE" else b
            if kind != "CREATE" and a not in tables:
                expected[i] = (no, "MISSING", a)
            elif makes in tables:
                expected[i] = (no, "EXISTS", makes)
            if i in expected:
                break
            tables -= {a}
            tables |= {makes} - {None}
    assert len(expected) > 30
    assert rehearse(spark, [[text[k].format(a, b) for k, a, b in s] for s in scripts], ["a", "b"]) == expected
    assert rehearse(spark, [], ["a"]) == {}
