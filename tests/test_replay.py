"""Schema replay on small made-up histories with known outcomes."""

from __future__ import annotations

import datetime as dt

from tableguard.operators.replay import schema_replay
from tableguard.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def history(spark, scripts, declared_rows):
    # Made-up repository, commits, migration files and declarations.
    repos = spark.createDataFrame([(1, "app", "spark_catalog", "app", "main", False, T0)], SCHEMAS["repositories"])
    commits = spark.createDataFrame(
        [(f"c{i}", 1, f"c{i-1}" if i else None, "dev", f"change {i}", T0 + dt.timedelta(hours=i),
          T0 + dt.timedelta(hours=i), "main") for i in range(len(scripts))],
        SCHEMAS["git_commits"],
    )
    files = spark.createDataFrame(
        [(100 + i, 1, f"c{i}", f"m{i}.sql", text, len(text.encode()), T0) for i, text in enumerate(scripts)]
        + [(100, 1, "c0", "m0.sql", scripts[0], len(scripts[0].encode()), T0)],
        SCHEMAS["migration_files"],
    )
    declared = spark.createDataFrame(declared_rows, SCHEMAS["declared_tables"])
    return files, commits, repos, declared


def test_replay_follows_columns_tables_and_renames(spark):
    scripts = [
        "CREATE TABLE users (id INT, name STRING);\nCREATE TABLE tmp (a INT);\nCREATE TABLE old_t (x INT);",
        "ALTER TABLE users ADD COLUMN age INT;\nALTER TABLE users RENAME COLUMN name TO full_name;",
        "ALTER TABLE users DROP COLUMN id;\nDROP TABLE tmp;\nCREATE TABLE snap AS SELECT * FROM users;",
        "ALTER TABLE old_t RENAME TO new_t;\nALTER TABLE new_t ADD COLUMN y DECIMAL(10, 2);",
        "CREATE TABLE IF NOT EXISTS users (other INT);",
    ]
    declared = [
        (1, 1, "users", None, [("full_name", "STRING"), ("age", "INT")]),
        (1, 2, "new_t", None, [("x", "INT"), ("y", "DECIMAL(10,2)")]),
        (1, 3, "tmp", None, [("a", "INT")]),
        (1, 4, "ghost", None, [("g", "INT")]),
    ]
    out = {r.table_name: r for r in schema_replay(*history(spark, scripts, declared)).collect()}
    assert out["users"].status == "match"
    assert [(c.name, c.type) for c in out["users"].replayed_columns] == [("full_name", "STRING"), ("age", "INT")]
    assert out["new_t"].status == "match"
    assert [c.name for c in out["new_t"].replayed_columns] == ["x", "y"]
    assert out["tmp"].status == "dropped_but_declared"
    assert out["snap"].status == "undeclared"
    assert out["ghost"].status == "never_created"
    assert "old_t" not in out
    assert out["users"].n_events == 5


def test_replay_reports_mismatch_and_unknown_columns(spark):
    scripts = [
        "CREATE TABLE a (id INT);\nCREATE TABLE b AS SELECT 1 AS one;",
        "ALTER TABLE a ADD COLUMN extra STRING;\nALTER TABLE b ADD COLUMN two INT;",
    ]
    declared = [(1, 1, "a", None, [("id", "INT")]), (1, 2, "b", None, [("one", "INT"), ("two", "INT")])]
    out = {r.table_name: r for r in schema_replay(*history(spark, scripts, declared)).collect()}
    assert out["a"].status == "mismatch"
    assert out["b"].status == "unknown_columns"
    assert out["b"].replayed_columns is None


def test_replay_walks_column_renames_drops_and_resets(spark):
    scripts = [
        "CREATE TABLE t (id INT, Name STRING, x INT);\nALTER TABLE u ADD COLUMN z INT;",
        "ALTER TABLE t RENAME COLUMN name TO Full;\nALTER TABLE t RENAME COLUMN FULL TO label;",
        "ALTER TABLE t DROP COLUMN x;\nALTER TABLE t ADD COLUMN x BIGINT;\nALTER TABLE t RENAME COLUMN id TO x2;",
        "ALTER TABLE t RENAME COLUMN x TO id;\nALTER TABLE t ADD COLUMNS (p INT, q DECIMAL(10,2));\n"
        "ALTER TABLE t DROP COLUMN (p, label);",
        "CREATE TABLE d (a INT);\nDROP TABLE d;\nALTER TABLE d ADD COLUMN b INT;",
        "CREATE TABLE IF NOT EXISTS d (c INT, e INT);\nALTER TABLE d RENAME COLUMN c TO cc;\n"
        "CREATE TABLE IF NOT EXISTS d (zz INT);",
        "ALTER TABLE u RENAME COLUMN z TO zed;",
    ]
    inputs = history(spark, scripts, [(1, 1, "t", None, [("x2", "INT")])])
    out = {r.table_name: r for r in schema_replay(*inputs).collect()}
    cols = {k: [(c.name, c.type) for c in v.replayed_columns] for k, v in out.items()}
    assert cols["t"] == [("x2", "INT"), ("id", "BIGINT"), ("q", "DECIMAL(10,2)")]
    assert (out["t"].n_events, out["t"].replay_exists, out["t"].status) == (9, True, "mismatch")
    assert cols["d"] == [("cc", "INT"), ("e", "INT")] and out["d"].replay_exists
    assert cols["u"] == [("zed", "INT")] and not out["u"].replay_exists


def test_names_used_again_quoted_or_qualified_stay_apart_and_together(spark):
    scripts = [
        "CREATE TABLE a (x INT);\nCREATE TABLE b (y INT);\nCREATE TABLE users (id INT);\nCREATE TABLE q (z INT);",
        "DROP TABLE b;\nALTER TABLE a RENAME TO b;\nALTER TABLE app.users ADD COLUMN age INT;",
        "ALTER TABLE `q` RENAME TO r;\nCREATE TABLE q (w INT);\nALTER TABLE b ADD COLUMN v INT;",
        "ALTER TABLE r RENAME TO s;\nALTER TABLE q RENAME TO r;\nALTER TABLE spark_catalog.app.`users` ADD COLUMN c INT;",
    ]
    out = {r.table_name: r for r in schema_replay(*history(spark, scripts, [(1, 1, "b", None, [("x", "INT"), ("v", "INT")])])).collect()}
    cols = {k: [c.name for c in v.replayed_columns] for k, v in out.items()}
    assert cols == {"b": ["x", "v"], "users": ["id", "age", "c"], "s": ["z"], "r": ["w"]}
    assert all(r.replay_exists for r in out.values()) and out["b"].status == "match"


def test_renaming_an_absent_table_changes_nothing(spark):
    scripts = [
        "CREATE TABLE kept (x INT);\nCREATE TABLE gone (y INT);\nDROP TABLE gone;",
        "ALTER TABLE gone RENAME TO step;\nALTER TABLE step RENAME TO kept;",
        "ALTER TABLE kept RENAME TO held;\nALTER TABLE never RENAME TO held;\nALTER TABLE held ADD COLUMN z INT;",
    ]
    out = {r.table_name: r for r in schema_replay(*history(spark, scripts, [(1, 1, "held", None, [("x", "INT"), ("z", "INT")])])).collect()}
    assert [k for k, v in out.items() if v.replay_exists] == ["held"]
    assert out["held"].status == "match"
