"""Reports on runs and column changes over small made-up histories, and catalog listings."""

from __future__ import annotations

import datetime as dt

from tableguard.operators import audit as AU
from tableguard.operators import tables as T
from tableguard.plans import restore
from tableguard.sources.catalog import list_tables
from tableguard.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def inputs(spark, scripts, runs=(), messages=()):
    # Made-up commits c0, c1, ... with one migration file each, and audited statements.
    messages = dict(messages)
    commits = spark.createDataFrame(
        [(f"{i:040x}", 1, None, "dev", messages.get(i, f"change {i}"), T0 + dt.timedelta(hours=i), T0, "main") for i in range(len(scripts))],
        SCHEMAS["git_commits"])
    files = spark.createDataFrame(
        [(i, 1, f"{i:040x}", f"m{i}.sql", s, len(s or ""), T0) for i, s in enumerate(scripts)], SCHEMAS["migration_files"])
    log = spark.createDataFrame(
        [(T0 + dt.timedelta(minutes=n), f"{i:040x}", s, "EXECUTE", status) for n, (i, s, status) in enumerate(runs)],
        SCHEMAS["ddl_audit_log"])
    return files, commits, log


def test_status_of_every_commit(spark):
    revert = 'Revert "change 1"\n\nThis reverts commit ' + f"{1:040x}."
    files, commits, log = inputs(
        spark, ["DROP TABLE a;", "DROP TABLE b;", "DROP TABLE b;", None, "DROP TABLE c;", "DROP TABLE d;"],
        [(0, "DROP TABLE a;", "SUCCESS"), (1, "DROP TABLE b;", "SUCCESS"), (4, "DROP TABLE c;", "failed")], {2: revert})
    rows = AU.migration_status(files.union(files), commits, log.union(log)).collect()
    assert [r.status for r in sorted(rows)] == ["APPLIED", "UNDONE", "REVERT", "EMPTY", "FAILED", "PENDING"]
    assert [(r.n_scripts, r.n_statements) for r in sorted(rows)][2:4] == [(1, 1), (1, 0)]


def test_a_failed_run_resumes_behind_its_successes(spark):
    script = "INSERT INTO t VALUES (1);\nINSERT INTO t VALUES (1);\nDROP TABLE t;"
    files, _, log = inputs(spark, [script, script], [
        (0, "INSERT  INTO t VALUES (1);", "SUCCESS"), (0, "INSERT INTO t VALUES (1);", "FAILED"), (1, "DROP TABLE t;", "SUCCESS")])
    rows = sorted(AU.resume_failed_runs(log, files).collect())
    assert [(r.step, r.script_id, r.stmt_no) for r in rows] == [(1, 0, 2), (2, 0, 3)]


def test_shapes_keep_keywords_only(spark):
    _, _, log = inputs(spark, [], [
        (0, "ALTER TABLE a.b ADD COLUMN c INT COMMENT 'x table';", "FAILED"), (1, "alter table `q` add column d string", "SUCCESS"),
        (1, "ALTER TABLE z ADD COLUMN e INT", "FAILED"), (2, "'it''s' 5 drop", "FAILED"), (3, "DROP TABLE", "SUCCESS")])
    rows = AU.failing_statement_shapes(log).collect()
    assert [tuple(r)[:5] for r in sorted(rows)] == [(1, "alter table ? add column ?", 2, 2, 3), (2, "? drop", 1, 1, 1)]


def test_listings_are_numbered_and_kept(spark, scratch_db):
    spark.sql(f"CREATE TABLE {scratch_db}.Kept (a INT) USING parquet")
    spark.sql(f"CREATE TABLE {scratch_db}.gone (a INT) USING parquet")
    spark.range(1).createOrReplaceTempView("passing")
    history = f"{scratch_db}.listings"
    first = list_tables(spark, scratch_db, history)
    assert {r.table_name for r in first.collect()} == {"kept", "gone", "listings"}
    spark.sql(f"DROP TABLE {scratch_db}.gone")
    second = list_tables(spark, f"spark_catalog.{scratch_db}", history).collect()
    assert {(r.listing_id, r.catalog, r.database, r.table_name) for r in second} == {
        (2, "spark_catalog", scratch_db, "kept"), (2, "spark_catalog", scratch_db, "listings")}
    assert first.count() == 3


def test_a_revert_brings_back_what_its_commit_changed(spark, scratch_db):
    revert = 'Revert "change 0"\n\nThis reverts commit ' + f"{0:040x}."
    _, commits, _ = inputs(spark, ["", ""], messages={1: revert})
    for name in ("a", "b"):
        spark.range(3).write.saveAsTable(f"{scratch_db}.{name}")
    at = dt.datetime(2026, 1, 1)
    T.truncate_table(spark, f"{scratch_db}.a", f"{0:040x}", at)
    T.drop_table(spark, f"{scratch_db}.a", f"{0:040x}", at + dt.timedelta(seconds=1))
    T.truncate_table(spark, f"{scratch_db}.b", "another", at)
    plan = restore.revert_restore_plan(commits, T.read_manifest(spark, scratch_db))
    restored = restore.restore_reverted(spark, plan)
    assert [(r.original_table, r.backup_table) for r in restored] == [("a", "a_backup_20260101_000000")]
    assert spark.table(f"{scratch_db}.a").count() == 3 and spark.table(f"{scratch_db}.b").count() == 0
    assert spark.catalog.tableExists(f"{scratch_db}.a_backup_20260101_000000")
