"""Skew-safe numbering and as-of lookups against plain window functions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tableguard.operators import ordering as O


def rows_with_a_hot_key(spark):
    rnd = random.Random(7)
    data = []
    for i in range(3000):
        key = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        grp = 1 if i % 5 else 2
        value = None if rnd.random() < 0.7 else f"v{i}"
        data.append((key, grp, rnd.randint(0, 400), i, value))
    return spark.createDataFrame(data, "k string, g int, t int, id int, v string")


def test_row_numbers_match_row_number(spark):
    df = rows_with_a_hot_key(spark)
    order = [F.col("t"), F.desc("id")]
    want = df.withColumn(
        "rn", F.row_number().over(Window.partitionBy("k", "g").orderBy(*order))
    )
    got = O.row_numbers(df, ["k", "g"], order, "rn", n_slices=16)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_running_last_matches_window_last(spark):
    df = rows_with_a_hot_key(spark)
    order = ["t", "id"]
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("hit", F.last("v", ignorenulls=True).over(w))
    got = O.running_last(df, ["k"], order, "v", "hit", n_slices=16)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_slices_split_a_hot_key(spark):
    df = rows_with_a_hot_key(spark)
    t = O.sliced(df, ["k"], ["t", "id"], n_slices=16)
    assert t.where(F.col("k") == "hot").select(O.SLICE).distinct().count() > 4
