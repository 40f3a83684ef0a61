"""Script files read straight from storage, one row per file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def or_none(read: Callable[[], DataFrame], schema: str) -> DataFrame:
    """What `read` returns, or no rows where its path doesn't exist."""
    try:
        return read()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return SparkSession.active().createDataFrame([], schema)


def read_script_files(spark: SparkSession, path: str, commit_id: str | None = None) -> DataFrame:
    """Read `.sql` files under `path` as `(script_id, repo_id, commit_id, path, text)`.

    Each file is one row (`wholetext`), so its statements stay together; the
    file path serves as a stable id, hashed to the 64-bit `script_id`. A path
    that doesn't exist holds no changes, so it gives no rows.
    """
    df = or_none(lambda: spark.read.text(path, wholetext=True).withColumn("path", F.input_file_name()), "value STRING, path STRING")
    return df.select(
        F.xxhash64("path").alias("script_id"),
        F.lit(None).cast("bigint").alias("repo_id"),
        F.lit(commit_id).cast("string").alias("commit_id"),
        "path",
        F.col("value").alias("text"),
    )
