"""Per-key numbering and as-of lookups that stay balanced under skew.

A window partitioned by a key sorts all rows of that key in one task, so a
key holding a large share of the data (one busy table, one common commit
subject) makes one task as long as the whole job. Here rows are instead
range-partitioned on the key *and* the order columns, which cuts a large key
into many contiguous slices. Each slice is numbered or scanned on its own,
and a small table with one row per (key, slice) carries offsets and
carried-in values from earlier slices.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableguard.session import cut_lineage

SLICE, POS = "_slice", "_pos"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _join_slices(rows: DataFrame, per_slice: DataFrame, keys: list[str]) -> DataFrame:
    """Join each row with its (key, slice) entry; NULL keys match NULL keys."""
    renamed = per_slice.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col(SLICE).alias("_kslice"),
        *[c for c in per_slice.columns if c not in keys and c != SLICE],
    )
    conds = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)] + [F.col(SLICE) == F.col("_kslice")]
    return rows.join(renamed, reduce(lambda a, b: a & b, conds))


def sliced(df: DataFrame, keys: list[str], order: list[Column | str], n_slices: int | None = None) -> DataFrame:
    """`df` in contiguous slices of the (keys, order) sort, each row tagged with
    its slice and its position inside the slice.

    The tagged rows are written to the checkpoint folder: slice boundaries come
    from sampling, so a recomputed task must not see different ones.
    """
    spark = df.sparkSession
    n = n_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [_col(k) for k in keys] + [_col(o) for o in order]
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    return cut_lineage(
        ranged.withColumn(SLICE, F.spark_partition_id()).withColumn(POS, F.monotonically_increasing_id())
    )


def row_numbers(
    df: DataFrame, keys: list[str], order: list[Column | str], name: str, n_slices: int | None = None
) -> DataFrame:
    """`df` with `name` = 1, 2, ... per key in `order` (like `row_number()`
    over a window partitioned by `keys`), without sorting a key in one task."""
    t = sliced(df, keys, order, n_slices)
    seg = t.groupBy(*keys, SLICE).agg(F.min(POS).alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select(*keys, SLICE, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return _join_slices(t, seg, keys).select(
        *df.columns, (F.col("_before") + (F.col(POS) - F.col("_first")) + 1).alias(name)
    )


def running_last(
    df: DataFrame, keys: list[str], order: list[Column | str], value: str, name: str, n_slices: int | None = None
) -> DataFrame:
    """`df` with `name` = the last non-null `value` at or before each row, per
    key in `order` (like `last(value, ignorenulls)` over a running window
    partitioned by `keys`), without sorting a key in one task."""
    return last_in_slices(sliced(df, keys, order, n_slices), keys, value, name).drop(SLICE, POS)


def last_in_slices(t: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """`running_last` over rows that are `sliced` already, for values that change while the order stays."""
    inside = Window.partitionBy(*keys, SLICE).orderBy(POS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = t.withColumn("_local", F.last(value, ignorenulls=True).over(inside))
    # Per (key, slice): the slice's last value; then, over the few slices of
    # a key, the last value of any earlier slice.
    tails = t.groupBy(*keys, SLICE).agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(POS))).alias("_tail"))
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*keys, SLICE, F.last("_tail", ignorenulls=True).over(earlier).alias("_carry"))
    return _join_slices(local, carry, keys).select(*t.columns, F.coalesce("_local", "_carry").alias(name))


def fold_in_slices(
    t: DataFrame, keys: list[str], value: str, name: str, fold: Callable[[str], Column], both: Callable[..., Column]
) -> DataFrame:
    """`t`, which is `sliced` already, with `name` = the running `fold` (`F.min` or `F.sum`) of `value` per key.

    `both` folds two values, of which either may be NULL.
    """
    inside = Window.partitionBy(*keys, SLICE).orderBy(POS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    tails = t.groupBy(*keys, SLICE).agg(fold(value).alias("_tail"))
    carry = tails.select(*keys, SLICE, fold("_tail").over(earlier).alias("_carry"))
    local = t.withColumn("_local", fold(value).over(inside))
    return _join_slices(local, carry, keys).select(*t.columns, both("_local", "_carry").alias(name))
