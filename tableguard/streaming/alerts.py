"""Streaming alerts: failed and stalled migration runs, and first sightings of drift.

Each alert is a streaming aggregation: its state holds what is known of a
commit or table, a micro-batch reads only its own rows and the state of their
keys, and the alerts that changed are written under the batch's number. The
alert table reads the newest alert per key. A replayed batch rewrites its own
partition, so alerts are never duplicated, and late rows correct their alert.

State is kept per key for as long as the query lives, since a late row may
always correct an alert; on large logs use the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableguard.operators import inventory as I
from tableguard.functions.text import norm_lower
from tableguard.operators.audit import RECONCILIATION
from tableguard.operators.journal import stalled_attempts
from tableguard.session import work_dir
from tableguard.sources.streams import table_stream
from tableguard.sources.tables import Tables
from tableguard.streaming.ingest import complete_rows
from tableguard.streaming.sinks import latest_per_key, read_store, write_batch

FAILURE_SCHEMA = (
    "commit_id STRING, failed_at TIMESTAMP, failed_statement STRING, n_success_before BIGINT, batch_id BIGINT"
)
STALL_SCHEMA = (
    "script_id BIGINT, attempts ARRAY<STRUCT<started_at: TIMESTAMP, stalled_at: TIMESTAMP, stmt_no: INT, n_finished: BIGINT, "
    "stalled: BOOLEAN>>, batch_id BIGINT"
)
DRIFT_SCHEMA = (
    "repo_id BIGINT, table_name STRING, first_listing_id BIGINT, first_seen TIMESTAMP, n_listings BIGINT, batch_id BIGINT"
)


def _write_changes(alerts: DataFrame, root: str, available_now: bool) -> StreamingQuery:
    """Run the aggregation `alerts` and write each batch's changed rows."""
    writer = alerts.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoints").foreachBatch(
        lambda batch, batch_id: write_batch(batch, f"{root}/alerts", batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def failure_alerts_stream(source: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Alert on every failed migration run in the audit stream `source`.

    A commit's state is its earliest failure and the set of its successes, as
    times and statement hashes, in which retried copies are one. It is as long
    as the run; the reconciler's rows, which share one commit id, are left out.
    """
    rows = complete_rows(source).where((F.col("action") == "EXECUTE") & (F.col("commit_id") != RECONCILIATION))
    runs = rows.groupBy("commit_id").agg(
        F.min(F.when(F.col("status") == "FAILED", F.struct("event_ts", "statement"))).alias("failure"),
        F.collect_set(F.when(
            F.col("status") == "SUCCESS", F.struct("event_ts", F.xxhash64("statement").alias("statement"))
        )).alias("successes"),
    )
    alerts = runs.where(F.col("failure").isNotNull()).select(
        "commit_id",
        F.col("failure.event_ts").alias("failed_at"),
        F.col("failure.statement").alias("failed_statement"),
        F.size(F.filter("successes", lambda s: s["event_ts"] < F.col("failure.event_ts"))).cast("bigint").alias(
            "n_success_before"),
    )
    return _write_changes(alerts, root, available_now)


def read_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    alerts = read_store(spark, f"{root}/alerts", FAILURE_SCHEMA)
    return latest_per_key(alerts, ["commit_id"], ["batch_id"]).drop("batch_id")


def stall_alerts_stream(source: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Alert on every run in the executor's journal `source` that stopped inside a statement.

    A script's state is the set of its events, as long as its attempts. A late
    event may join two attempts or finish one, so each batch writes all stalled
    attempts of the scripts that it touched, also when none are left.
    """
    rows = source.withColumn("event", norm_lower("event")).where("event in ('started', 'finished', 'failed')")
    scripts = rows.groupBy("script_id").agg(F.collect_set(F.struct("event_ts", "stmt_no", "event")).alias("events"))
    return _write_changes(scripts.select("script_id", stalled_attempts(F.col("events")).alias("attempts")), root, available_now)


def read_stall_alerts(spark: SparkSession, root: str) -> DataFrame:
    alerts = latest_per_key(read_store(spark, f"{root}/alerts", STALL_SCHEMA), ["script_id"], ["batch_id"])
    return alerts.select("script_id", F.inline("attempts")).drop("stalled")


def drift_alerts_stream(
    source: DataFrame, repositories: DataFrame, declared: DataFrame, root: str, available_now: bool = True
) -> StreamingQuery:
    """Alert the first time a listing shows an undeclared, unprotected table.

    A listing counts once for a table however often its rows are delivered.
    """
    scopes = I.repository_scopes(repositories).select("repo_id", "catalog", "database")
    decl = I.latest_declarations(repositories, declared).select("repo_id", "table_name")
    listed = source.where(~F.col("is_temporary")).join(scopes, ["catalog", "database"]).select(
        "repo_id", F.lower(F.trim("table_name")).alias("table_name"), "listing_id", "listed_at"
    )
    drift = listed.where(~I.is_protected(F.col("table_name"))).join(decl, ["repo_id", "table_name"], "left_anti")
    alerts = drift.dropDuplicates(["repo_id", "table_name", "listing_id"]).groupBy("repo_id", "table_name").agg(
        F.min(F.struct("listed_at", "listing_id")).alias("f"), F.count(F.lit(1)).alias("n_listings")
    ).select(
        "repo_id", "table_name", F.col("f.listing_id").alias("first_listing_id"),
        F.col("f.listed_at").alias("first_seen"), "n_listings",
    )
    return _write_changes(alerts, root, available_now)


def read_drift_alerts(spark: SparkSession, root: str) -> DataFrame:
    alerts = read_store(spark, f"{root}/alerts", DRIFT_SCHEMA)
    return latest_per_key(alerts, ["repo_id", "table_name"], ["batch_id"]).drop("batch_id")


def streaming_failure_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure alerts over `ddl_audit_log` of `data_dir` read as a stream."""
    root = work_dir(spark, "failure_alerts")
    failure_alerts_stream(table_stream(spark, data_dir, "ddl_audit_log"), root)
    return read_failure_alerts(spark, root)


def streaming_drift_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift alerts over `live_tables` of `data_dir` read as a stream."""
    root = work_dir(spark, "drift_alerts")
    t = Tables(spark, data_dir)
    drift_alerts_stream(table_stream(spark, data_dir, "live_tables"), t.repositories, t.declared_tables, root)
    return read_drift_alerts(spark, root)


def stalled_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on stalled runs over `run_events` of `data_dir` read as a stream."""
    root = work_dir(spark, "stall_alerts")
    stall_alerts_stream(table_stream(spark, data_dir, "run_events"), root)
    return read_stall_alerts(spark, root)
