"""Keeping the change-set table current as migration files arrive.

Each micro-batch upserts the DDL rows of its files, keyed by
`(script_id, stmt_no)`: the rows are appended to the batch's own partitions
and the table reads the newest version of every key (merge on read). Keys are
never deleted; re-ingested copies produce the same rows again and change
nothing. `compact_change_sets` folds the versions into one plain table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableguard.operators import scripts as S
from tableguard.session import work_dir
from tableguard.sources.streams import table_stream
from tableguard.streaming.sinks import bucket_of, latest_per_key, read_store, write_batch

VERSIONS_SCHEMA = (
    "script_id BIGINT, stmt_no INT, commit_id STRING, statement STRING, ddl_type STRING, "
    "ingested_at TIMESTAMP, bucket INT, batch_id BIGINT"
)
KEY = ["script_id", "stmt_no"]


def change_set_rows(files: DataFrame) -> DataFrame:
    """DDL rows of a batch of files; the newest ingestion of a script wins."""
    newest = latest_per_key(files, ["script_id"], ["ingested_at"])
    return S.extract_ddl(S.file_statements(newest, keep=("commit_id", "ingested_at"))).select(
        "script_id", "stmt_no", "commit_id", "statement", "ddl_type", "ingested_at",
        bucket_of(F.col("script_id")).alias("bucket"),
    )


def upsert_change_sets(source: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Merge the DDL rows of arriving files into the versions under `root`."""
    versions = f"{root}/versions"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(change_set_rows(batch), versions, batch_id, ("bucket", "batch_id"))

    writer = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/_checkpoints")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def read_change_sets(spark: SparkSession, root: str) -> DataFrame:
    """The current change set: the newest version of every key."""
    v = read_store(spark, f"{root}/versions", VERSIONS_SCHEMA)
    return latest_per_key(v, KEY, ["batch_id", "ingested_at"]).select(
        "script_id", "stmt_no", "commit_id", "statement", "ddl_type"
    )


def compact_change_sets(spark: SparkSession, root: str, table_path: str) -> None:
    """Write the current change set as one plain Parquet table."""
    read_change_sets(spark, root).write.mode("overwrite").parquet(table_path)


def upsert_change_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change set from `migration_files` of `data_dir` read as a stream."""
    root = work_dir(spark, "change_sets")
    upsert_change_sets(table_stream(spark, data_dir, "migration_files"), root)
    return read_change_sets(spark, root)
