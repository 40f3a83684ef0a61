"""Listing what a live catalog holds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.session import quote_ident
from tableguard.sources.tables import SCHEMAS


def list_tables(spark: SparkSession, namespace: str, history: str) -> DataFrame:
    """List the tables of `namespace` now, append the listing to the table
    `history`, and return its rows, in the form that reconciliation reads.

    `namespace` is a database, or `catalog.database`. Temporary views aren't
    listed. Listings are numbered upwards from 1; the history is created on first use.
    """
    *catalog, database = namespace.split(".")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {history} ({SCHEMAS['live_tables']}) USING parquet")
    last = spark.table(history).agg(F.max("listing_id")).first()[0] or 0
    spark.sql(f"SHOW TABLES IN {quote_ident(namespace)}").where("not isTemporary").select(
        F.lit(last + 1).cast("bigint").alias("listing_id"), F.lit(dt.datetime.now(dt.timezone.utc)).alias("listed_at"),
        F.lit(catalog[0] if catalog else spark.catalog.currentCatalog()).alias("catalog"),
        F.lit(database.lower()).alias("database"), F.lower("tableName").alias("table_name"), F.lit(False).alias("is_temporary"),
    ).write.insertInto(history)
    return spark.table(history).where(F.col("listing_id") == last + 1)
