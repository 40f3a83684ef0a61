"""Executing migration scripts: order, snapshots, audit and failure handling."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from tableguard.plans import migrate as M
from tests.test_scripts import HARBOUR


def clock():
    ticks = itertools.count()
    return lambda: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=next(ticks))


def test_a_migration_runs_end_to_end(spark, scratch_db):
    results = M.apply_migration(spark, HARBOUR, "c1", database=scratch_db, clock=clock())
    assert [r.status for r in results] == ["SUCCESS"] * 6
    assert not spark.catalog.tableExists(f"{scratch_db}.tide_marks")
    assert [tuple(r) for r in spark.table(f"{scratch_db}.berth_log").collect()] == [("west", 7)]
    backups = {m.stmt_no: m for m in spark.table(f"{scratch_db}.ddl_backup_manifest").collect()}
    assert {n: m.original_table for n, m in backups.items()} == {4: "berth_log", 6: "tide_marks"}
    assert spark.table(f"{scratch_db}.{backups[4].backup_table}").count() == 2
    assert [a.status for a in spark.table(f"{scratch_db}.ddl_audit_log").collect()] == ["SUCCESS"] * 6


def test_stops_at_first_failure(spark, scratch_db):
    script = (
        "CREATE TABLE t (id INT) USING parquet;\n"
        "INSERT INTO missing_table VALUES (1);\n"
        "INSERT INTO t VALUES (2);\n"
    )
    with pytest.raises(M.MigrationError) as err:
        M.apply_migration(spark, script, "c2", database=scratch_db, clock=clock())
    assert err.value.stmt_no == 2
    audit = spark.table(f"{scratch_db}.ddl_audit_log").collect()
    assert sorted(a.status for a in audit) == ["FAILED", "SUCCESS"]
    assert spark.table(f"{scratch_db}.t").count() == 0


def test_rename_and_drop_column_on_parquet(spark, scratch_db):
    script = (
        "CREATE TABLE p (a INT, b STRING) USING parquet;\nINSERT INTO p VALUES (1, 'x');\n"
        "ALTER TABLE p RENAME COLUMN a TO c;\nALTER TABLE p DROP COLUMN b;\n"
    )
    M.apply_migration(spark, script, "c3", database=scratch_db, clock=clock())
    rows = spark.table(f"{scratch_db}.p").collect()
    assert [r.asDict() for r in rows] == [{"c": 1}]
    manifest = spark.table(f"{scratch_db}.ddl_backup_manifest").collect()
    assert [(m.original_table, m.stmt_no) for m in manifest] == [("p", 3)]


def test_ambiguous_script_is_refused_before_running(spark, scratch_db):
    with pytest.raises(M.AmbiguousScriptError):
        M.apply_migration(spark, "CREATE TABLE z (id INT) USING parquet; DROP TABLE z;", "c4", database=scratch_db)
    assert not spark.catalog.tableExists(f"{scratch_db}.z")


def test_unreadable_risky_statement_fails(spark, scratch_db):
    with pytest.raises(M.MigrationError):
        M.apply_migration(spark, "TRUNCATE t;", "c5", database=scratch_db, clock=clock())
    audit = spark.table(f"{scratch_db}.ddl_audit_log").collect()
    assert [a.status for a in audit] == ["FAILED"]


def test_drop_if_exists_of_absent_table_takes_no_snapshot(spark, scratch_db):
    M.apply_migration(spark, "DROP TABLE IF EXISTS nothing_here;", "c6", database=scratch_db, clock=clock())
    assert not spark.catalog.tableExists(f"{scratch_db}.ddl_backup_manifest") or spark.table(
        f"{scratch_db}.ddl_backup_manifest").count() == 0
