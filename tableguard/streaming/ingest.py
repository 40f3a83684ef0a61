"""Streaming ingestion of migration files and of the audit log.

Each job runs two queries over one source: accepted rows go to a Parquet
file sink, unusable rows to a quarantine sink with a reason. File sinks commit
through their metadata log, so a stop at any point followed by a restart from
the same checkpoint loses nothing and writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableguard.functions.text import strip
from tableguard.operators.audit import AUDIT_COLUMNS
from tableguard.session import work_dir
from tableguard.sources.streams import table_stream
from tableguard.sources.tables import SCHEMAS

# A second more than the three days that a row may be late, so that the last moment counts.
LATE_TOLERANCE = "3 days 1 second"


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)


def _run(queries: list[StreamingQuery], available_now: bool) -> list[StreamingQuery]:
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def file_problem(files: DataFrame) -> F.Column:
    """Why a migration-file row is unusable, or NULL when it is valid."""
    return (
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.col("size_bytes").isNull(), F.lit("null_size"))
        .when(F.col("size_bytes") != F.octet_length("text"), F.lit("size_mismatch"))
    )


def ingest_migration_files(
    source: DataFrame, target: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Accept each valid script once (rows sharing a `script_id` are copies),
    byte for byte; quarantine rows with a NULL text or a wrong size."""
    checked = source.withColumn("reason", file_problem(source))
    accepted = checked.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["script_id"])
    rejected = checked.where(F.col("reason").isNotNull())
    return _run([
        _start(accepted, target, f"{checkpoint}/accepted", available_now),
        _start(rejected, quarantine, f"{checkpoint}/quarantine", available_now),
    ], available_now)


def audit_problem() -> F.Column:
    return (
        F.when(F.col("commit_id").isNull(), F.lit("null_commit_id"))
        .when(F.col("statement").isNull(), F.lit("null_statement"))
        .when(F.col("status").isNull(), F.lit("null_status"))
    )


def complete_rows(source: DataFrame) -> DataFrame:
    """The audit rows with a commit, statement and status, the status normalised."""
    return source.where(audit_problem().isNull()).withColumn("status", F.upper(strip("status")))


def clean_audit_stream(source: DataFrame, late_tolerance: str = LATE_TOLERANCE) -> DataFrame:
    """Complete audit rows, status normalised, retried copies once.

    Duplicates are tracked for `late_tolerance` behind the newest event, so
    rows arriving that late still count and the state stays bounded.
    """
    return complete_rows(source).withWatermark("event_ts", late_tolerance).dropDuplicates(AUDIT_COLUMNS)


def ingest_audit_stream(
    source: DataFrame, target: str, quarantine: str, checkpoint: str,
    available_now: bool = True, late_tolerance: str = LATE_TOLERANCE,
) -> list[StreamingQuery]:
    """Append the clean audit history and quarantine incomplete rows."""
    rejected = source.withColumn("reason", audit_problem()).where(F.col("reason").isNotNull())
    return _run([
        _start(clean_audit_stream(source, late_tolerance), target, f"{checkpoint}/clean", available_now),
        _start(rejected, quarantine, f"{checkpoint}/quarantine", available_now),
    ], available_now)


def ingest_migration_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest `migration_files` of `data_dir` as a stream; return the accepted table."""
    root = work_dir(spark, "ingest_migration_files")
    ingest_migration_files(
        table_stream(spark, data_dir, "migration_files"), f"{root}/accepted", f"{root}/quarantine", f"{root}/_checkpoints"
    )
    return spark.read.schema(SCHEMAS["migration_files"]).parquet(f"{root}/accepted")


def ingest_audit_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest `ddl_audit_log` of `data_dir` as a stream; return the clean history."""
    root = work_dir(spark, "ingest_audit_stream")
    ingest_audit_stream(
        table_stream(spark, data_dir, "ddl_audit_log"), f"{root}/history", f"{root}/quarantine", f"{root}/_checkpoints"
    )
    return spark.read.schema(SCHEMAS["ddl_audit_log"]).parquet(f"{root}/history")
