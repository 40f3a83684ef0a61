"""Column expressions shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space between words: the space and the control characters tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One table of the corpus folder, read through Spark so any store works."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row.

    Inside a lambda an outer expression would be evaluated again for every
    element; bound to a lambda variable it is not.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def free_name(df: DataFrame, wish: str) -> str:
    """A column name that `df` does not have yet (names compare case-blind)."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish
