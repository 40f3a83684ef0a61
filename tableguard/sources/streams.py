"""Streaming readers over folders (or single files) of Parquet, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableguard.sources.tables import SCHEMAS, table_path


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file: a file stream source needs a folder
    or a pattern, and a pattern whose last character is a class qualifies."""
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `path` as rows of history table `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream the one-file table `<data_dir>/<table>.parquet`."""
    return read_stream(spark, single_file_glob(table_path(data_dir, table)), table)
