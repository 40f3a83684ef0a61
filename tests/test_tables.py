"""Table operators on scratch tables: every change can be undone by a restore."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tableguard.operators import audit as AU
from tableguard.operators import tables as T

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
EMP = "emp_id BIGINT, emp_name STRING, department STRING, salary DECIMAL(10,2), created_date TIMESTAMP"


def employees(spark):
    t = dt.datetime(2024, 5, 1, 12, 0)
    rows = [
        (1, "Ana", "Engineering", Decimal("10.00"), t),
        (1, "Ana", "Engineering", Decimal("10.00"), t),
        (2, None, " engineering ", None, t),
        (3, "Bo", None, Decimal("0.01"), t),
    ]
    return spark.createDataFrame(rows, EMP)


def scratch_table(spark, db):
    name = f"{db}.employees"
    employees(spark).write.format("parquet").saveAsTable(name)
    return name


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_is_a_full_independent_copy(spark, scratch_db):
    t = scratch_table(spark, scratch_db)
    row = T.snapshot_table(spark, t, "c1", NOW, stmt_no=3)
    assert row.backup_table == "employees_backup_20240101_000000"
    spark.sql(f"TRUNCATE TABLE {t}")
    assert same_rows(spark.table(f"{scratch_db}.{row.backup_table}"), employees(spark))
    manifest = T.read_manifest(spark, scratch_db).collect()
    assert [(m.original_table, m.commit_id, m.stmt_no) for m in manifest] == [("employees", "c1", 3)]


def test_snapshot_name_collision_records_nothing(spark, scratch_db):
    t = scratch_table(spark, scratch_db)
    T.snapshot_table(spark, t, "c1", NOW)
    with pytest.raises(T.BackupExistsError):
        T.snapshot_table(spark, t, "c2", NOW)
    assert T.read_manifest(spark, scratch_db).count() == 1


@pytest.mark.parametrize("change", ["add", "rename", "drop_column", "truncate", "drop_table"])
def test_every_change_is_undone_by_restore(spark, scratch_db, change):
    t = scratch_table(spark, scratch_db)
    if change == "add":
        T.add_column(spark, t, "email", "STRING", "c1", NOW)
        assert spark.table(t).where(F.col("email").isNotNull()).count() == 0
    elif change == "rename":
        T.rename_column(spark, t, "emp_name", "full_name", "c1", NOW)
        assert spark.table(t).columns == ["emp_id", "full_name", "department", "salary", "created_date"]
    elif change == "drop_column":
        T.drop_column(spark, t, "department", "c1", NOW)
        assert spark.table(t).columns == ["emp_id", "emp_name", "salary", "created_date"]
    elif change == "truncate":
        T.truncate_table(spark, t, "c1", NOW)
        assert spark.table(t).count() == 0
    else:
        T.drop_table(spark, t, "c1", NOW)
        assert not spark.catalog.tableExists(t)
    T.restore_tables(spark, T.read_manifest(spark, scratch_db))
    restored = spark.table(t)
    assert restored.schema.simpleString() == employees(spark).schema.simpleString()
    assert same_rows(restored, employees(spark))
    T.restore_tables(spark, T.read_manifest(spark, scratch_db))
    assert same_rows(spark.table(t), employees(spark))


def test_missing_column_fails_and_leaves_table(spark, scratch_db):
    t = scratch_table(spark, scratch_db)
    with pytest.raises(ValueError):
        T.rename_column(spark, t, "nope", "x", "c1", NOW)
    with pytest.raises(ValueError):
        T.drop_column(spark, t, "nope", "c1", NOW)
    assert same_rows(spark.table(t), employees(spark))
    assert not spark.catalog.tableExists(f"{scratch_db}.{T.MANIFEST_NAME}") or T.read_manifest(spark, scratch_db).count() == 0


def test_drop_absent_table(spark, scratch_db):
    assert T.drop_table(spark, f"{scratch_db}.absent", "c1", NOW, if_exists=True) is None
    with pytest.raises(ValueError):
        T.drop_table(spark, f"{scratch_db}.absent", "c1", NOW)


def test_restore_resolves_every_backup_first(spark, scratch_db):
    t = scratch_table(spark, scratch_db)
    T.truncate_table(spark, t, "c1", NOW)
    manifest = T.read_manifest(spark, scratch_db).unionByName(
        spark.createDataFrame(
            [("spark_catalog", scratch_db, "other", "other_backup_20240101_000000", "20240101_000000", "c1", 1)],
            T.MANIFEST_SCHEMA,
        )
    )
    with pytest.raises(T.MissingBackupError):
        T.restore_tables(spark, manifest)
    assert spark.table(t).count() == 0


def test_load_rows_casts_by_position_and_fails_on_overflow(spark, scratch_db):
    src = spark.createDataFrame([(1, 12.345), (2, 7.0)], "a BIGINT, b DOUBLE")
    out = T.load_rows(spark, src, f"{scratch_db}.typed", "id BIGINT, price DECIMAL(10,2)")
    assert sorted((r.id, r.price) for r in out.collect()) == [(1, Decimal("12.35")), (2, Decimal("7.00"))]
    bad = spark.createDataFrame([(1, 1e12)], "a BIGINT, b DOUBLE")
    with pytest.raises(Exception):
        T.load_rows(spark, bad, f"{scratch_db}.typed2", "id BIGINT, price DECIMAL(10,2)")


def test_table_diff_counts_multiplicity(spark):
    backup = employees(spark)
    current = backup.where("emp_id <> 3").union(backup.where("emp_id = 2"))
    got = {(r.emp_id, r.side, r.n) for r in T.table_diff(current, backup).collect()}
    assert got == {(3, "only_in_backup", 1), (2, "only_in_current", 1)}


def test_audit_rows_are_data_not_sql(spark, scratch_db):
    table = f"{scratch_db}.ddl_audit_log"
    # A made-up statement full of quotes and backslashes.
    text = "INSERT INTO t VALUES ('it''s', '\\\\n', \"q\");"
    recs = spark.createDataFrame([("c1", text, "EXECUTE", "SUCCESS"), ("c1", None, "EXECUTE", None)],
                                 "commit_id STRING, statement STRING, action STRING, status STRING")
    AU.append_audit(spark, recs, table)
    AU.append_audit(spark, recs, table)
    rows = spark.table(table).collect()
    assert len(rows) == 4 and sorted(str(r.statement) for r in rows).count(text) == 2
    assert all(r.event_ts is not None for r in rows)


def test_integer_columns_refuse_fractions(spark, scratch_db):
    src = spark.createDataFrame([(1.0, "7"), (None, None)], "a DOUBLE, b STRING")
    out = T.load_rows(spark, src, f"{scratch_db}.whole", "a BIGINT, b INT")
    assert sorted(out.collect(), key=str) == [(1, 7), (None, None)]
    with pytest.raises(Exception, match="does not fit a bigint"):
        T.load_rows(spark, spark.createDataFrame([(1.7,)], "a DOUBLE"), f"{scratch_db}.part", "a BIGINT")


def test_failed_rewrites_leave_every_row(spark, scratch_db, monkeypatch):
    t = scratch_table(spark, scratch_db)
    with pytest.raises(Exception):  # the write fails
        T._rewrite(spark, t, lambda df: df.withColumn("x", F.raise_error(F.lit("made-up failure")).cast("int")))
    assert same_rows(spark.table(t), employees(spark))
    # The new table can't take the name.
    names = iter(["stage_1", "old_1"])
    monkeypatch.setattr(T, "unique_name", lambda _: next(names))

    class Session:
        def __getattr__(self, name):
            return getattr(spark, name)

        def sql(self, text):
            if "stage_1 RENAME" in text:
                raise RuntimeError("made-up failure")
            return spark.sql(text)

    with pytest.raises(RuntimeError):
        T._rewrite(Session(), t, lambda df: df.drop("salary"))
    assert same_rows(spark.table(t), employees(spark))


@pytest.mark.parametrize(("value", "given", "declared", "fits"), [
    (dt.datetime(2024, 1, 1, 9), "TIMESTAMP", "DATE", False), (dt.datetime(2024, 1, 1), "TIMESTAMP", "DATE", True),
    (5, "INT", "BOOLEAN", False), (1, "INT", "BOOLEAN", True), (16777217, "INT", "FLOAT", False), (16777216, "INT", "FLOAT", True),
    ("2024-01-01 09:00", "STRING", "DATE", False), ("2024-01-01", "STRING", "DATE", True), ("0.1", "STRING", "FLOAT", True),
    (2.345, "DOUBLE", "DECIMAL(5,2)", True), ([1.5], "ARRAY<DOUBLE>", "ARRAY<INT>", False), (2**40, "BIGINT", "INT", False), (12, "INT", "STRING", True),
])
def test_a_value_that_its_cast_changes_fails_to_load(spark, scratch_db, value, given, declared, fits):
    src = spark.createDataFrame([(value,), (None,)], f"a {given}")
    if fits:
        assert T.load_rows(spark, src, f"{scratch_db}.t", f"a {declared}").where("a is not null").count() == 1
    else:
        with pytest.raises(Exception, match="does not fit"):
            T.load_rows(spark, src, f"{scratch_db}.t", f"a {declared}")


def test_a_failed_restore_leaves_every_original(spark, scratch_db, monkeypatch):
    t = scratch_table(spark, scratch_db)
    spark.range(3).write.format("parquet").saveAsTable(f"{scratch_db}.other")
    for name in (t, f"{scratch_db}.other"):
        T.snapshot_table(spark, name, "c1", NOW)
    spark.sql(f"INSERT INTO {scratch_db}.other VALUES (9)")
    spark.sql(f"INSERT INTO {t} VALUES (9, 'made up', NULL, NULL, NULL)")
    read = type(spark).table

    def broken(self, name):  # the second copy fails while it is written
        df = read(self, name)
        return df.withColumn("id", F.raise_error(F.lit("made-up failure")).cast("long")) if "other_backup" in name else df

    monkeypatch.setattr(type(spark), "table", broken)
    with pytest.raises(Exception, match="made-up failure"):
        T.restore_tables(spark, T.read_manifest(spark, scratch_db))
    monkeypatch.undo()
    assert spark.table(t).count() == 5 and spark.table(f"{scratch_db}.other").count() == 4
    assert not [x.name for x in spark.catalog.listTables(scratch_db) if x.name.startswith(("stage", "old"))]
    T.restore_tables(spark, T.read_manifest(spark, scratch_db))
    assert spark.table(t).count() == 4 and spark.table(f"{scratch_db}.other").count() == 3
