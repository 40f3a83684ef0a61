"""Idempotent micro-batch sinks for `foreachBatch`.

A batch is written into the partitions of its own `batch_id` with dynamic
partition overwrite, so replaying a batch after a failure rewrites the same
partitions instead of adding rows. Readers resolve the newest row per key
(merge on read), so updates cost one append per batch, not a table rewrite.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

N_BUCKETS = 64


def bucket_of(*keys) -> F.Column:
    """Hash bucket of a key, used to prune history reads to affected keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(N_BUCKETS)).cast("int")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ("batch_id",)) -> None:
    """Write one micro-batch idempotently under `path`."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a batch store with its full schema (partition columns included);
    a store no batch has written yet reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The newest row of each key by `order` (descending).

    A `max_by` aggregation, reduced map-side before the shuffle, so a key
    with very many versions (a script re-ingested over and over) is not
    gathered in one task the way a window partition would be.
    """
    rest = [c for c in df.columns if c not in keys]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)
