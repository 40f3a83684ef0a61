"""Streaming jobs: the result equals the batch answer, whatever the batching,
and a stop followed by a restart neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

from pyspark.sql import functions as F

from tableguard.operators import audit as AU
from tableguard.operators import inventory as I
from tableguard.operators import scripts as S
from tableguard.sources.streams import read_stream
from tableguard.sources.tables import SCHEMAS, Tables, read_table
from tableguard.streaming import alerts, ingest, upsert


def split_into_files(df, n: int) -> str:
    """Write `df` as `n` Parquet files in a fresh folder, to arrive one by one."""
    folder = tempfile.mkdtemp(prefix="tg-src-")
    parts = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(n))).cache()
    for i in range(n):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i}")
    return folder


def staged(folder: str, upto: int, n: int) -> str:
    """A source folder holding the first `upto` of the `n` files."""
    stage = tempfile.mkdtemp(prefix="tg-stage-")
    for i in range(upto):
        shutil.copytree(f"{folder}/part-{i}", f"{stage}/part-{i}")
    return stage


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_migration_files_ingest_survives_restart(spark, sf_dir):
    mf = read_table(spark, sf_dir, "migration_files")
    src = split_into_files(mf.union(mf.limit(50)), 4)
    root = tempfile.mkdtemp(prefix="tg-ingest-")
    stage = staged(src, 2, 4)
    stream = lambda: read_stream(spark, f"{stage}/*", "migration_files", max_files_per_trigger=1)
    ingest.ingest_migration_files(stream(), f"{root}/ok", f"{root}/bad", f"{root}/ck")
    for i in (2, 3):
        shutil.copytree(f"{src}/part-{i}", f"{stage}/part-{i}")
    ingest.ingest_migration_files(stream(), f"{root}/ok", f"{root}/bad", f"{root}/ck")
    got = spark.read.parquet(f"{root}/ok")
    valid = mf.where(F.col("text").isNotNull() & (F.col("size_bytes") == F.octet_length("text")))
    assert got.count() == got.select("script_id").distinct().count()
    assert rows(got.select(*mf.columns)) == rows(valid.dropDuplicates(["script_id"]))
    bad = spark.read.parquet(f"{root}/bad")
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_audit_stream_equals_batch_cleaning(spark, sf_dir):
    audit = read_table(spark, sf_dir, "ddl_audit_log")
    src = split_into_files(audit, 3)
    root = tempfile.mkdtemp(prefix="tg-audit-")
    ingest.ingest_audit_stream(
        read_stream(spark, f"{src}/*", "ddl_audit_log", max_files_per_trigger=1),
        f"{root}/h", f"{root}/q", f"{root}/ck", late_tolerance="3650 days",
    )
    assert rows(spark.read.parquet(f"{root}/h")) == rows(AU.clean_audit(audit))


def test_failure_alerts_equal_batch_answer_after_restart(spark, sf_dir):
    audit = read_table(spark, sf_dir, "ddl_audit_log")
    src = split_into_files(audit, 3)
    root = tempfile.mkdtemp(prefix="tg-alerts-")
    stage = staged(src, 1, 3)
    stream = lambda: read_stream(spark, f"{stage}/*", "ddl_audit_log", max_files_per_trigger=1)
    alerts.failure_alerts_stream(stream(), root)
    for i in (1, 2):
        shutil.copytree(f"{src}/part-{i}", f"{stage}/part-{i}")
    alerts.failure_alerts_stream(stream(), root)
    got = alerts.read_failure_alerts(spark, root)
    assert rows(got) == rows(AU.failure_alerts(audit))


def test_late_and_repeated_rows_correct_their_alert(spark):
    # Made-up audit rows, a file per batch: a run fails, an older success and an older failure follow.
    at = lambda day: dt.datetime(2026, 1, day)
    ok, bad = "SUCCESS", "FAILED"
    batches = [
        [(at(9), "c", "s3", bad), (at(8), "c", "s2", ok), (at(8), "d", "s1", ok)],
        [(at(8), "c", "s2", ok), (at(6), "c", "s1", ok), (at(9), "c", "s3", bad)],
        [(at(7), "c", "s0", " failed"), (at(20), "e", None, bad)],
    ]
    folder, root, seen = tempfile.mkdtemp(prefix="tg-late-"), tempfile.mkdtemp(prefix="tg-alerts-"), []
    for i, batch in enumerate(batches):
        spark.createDataFrame([(t, c, s, "EXECUTE", r) for t, c, s, r in batch], SCHEMAS["ddl_audit_log"]).coalesce(1).write.parquet(f"{folder}/part-{i}")
        alerts.failure_alerts_stream(read_stream(spark, f"{folder}/*", "ddl_audit_log"), root)
        seen.append(rows(alerts.read_failure_alerts(spark, root)))
    assert seen == [[("c", at(9), "s3", 1)], [("c", at(9), "s3", 2)], [("c", at(7), "s0", 1)]]


def test_drift_alerts_equal_plain_answer_after_restart(spark, sf_dir):
    tables = Tables(spark, sf_dir)
    listings = read_table(spark, sf_dir, "live_tables")
    src = split_into_files(listings.union(listings.limit(300)), 3)
    root = tempfile.mkdtemp(prefix="tg-drift-")
    stage = staged(src, 1, 3)
    for arriving in ((), (1, 2)):
        for i in arriving:
            shutil.copytree(f"{src}/part-{i}", f"{stage}/part-{i}")
        source = read_stream(spark, f"{stage}/*", "live_tables", max_files_per_trigger=1)
        alerts.drift_alerts_stream(source, tables.repositories, tables.declared_tables, root)
    repos = {(r.catalog, r.namespace.lower()): r.repo_id for r in tables.repositories.collect()}
    declared = {(r.repo_id, r.table_name) for r in I.latest_declarations(tables.repositories, tables.declared_tables).collect()}
    shown = {}
    for r in listings.where("not is_temporary").collect():
        key = (repos.get((r.catalog, r.database)), r.table_name)
        own = r.table_name in ("ddl_audit_log", "ddl_backup_manifest") or "_backup_" in r.table_name
        if key[0] is not None and key not in declared and not own:
            shown.setdefault(key, set()).add((r.listed_at, r.listing_id))
    want = sorted((*key, min(seen)[1], min(seen)[0], len(seen)) for key, seen in shown.items())
    assert want and rows(alerts.read_drift_alerts(spark, root)) == want


def test_change_set_upsert_has_no_duplicates(spark, sf_dir):
    mf = read_table(spark, sf_dir, "migration_files")
    src = split_into_files(mf.union(mf.limit(100)), 3)
    root = tempfile.mkdtemp(prefix="tg-upsert-")
    upsert.upsert_change_sets(read_stream(spark, f"{src}/*", "migration_files", max_files_per_trigger=1), root)
    got = upsert.read_change_sets(spark, root)
    want = S.ddl_statements(mf, keep=("commit_id",)).select("script_id", "stmt_no", "commit_id", "statement", "ddl_type")
    assert rows(got) == rows(want)


def test_a_row_three_days_late_still_counts(spark):
    # Made-up audit rows: the second file's row is exactly three days older than the first's.
    new = dt.datetime(2026, 1, 10)
    folder, root = tempfile.mkdtemp(prefix="tg-late-"), tempfile.mkdtemp(prefix="tg-audit-")
    for i, at in enumerate([new, new - dt.timedelta(days=3), new]):
        spark.createDataFrame([(at, f"c{i}", "DROP TABLE t;", "EXECUTE", "SUCCESS")], SCHEMAS["ddl_audit_log"]).coalesce(1).write.parquet(f"{folder}/part-{i}")
        source = read_stream(spark, f"{folder}/*", "ddl_audit_log", max_files_per_trigger=1)
        ingest.ingest_audit_stream(source, f"{root}/h", f"{root}/q", f"{root}/ck")
    assert sorted(r.commit_id for r in spark.read.parquet(f"{root}/h").collect()) == ["c0", "c1", "c2"]
