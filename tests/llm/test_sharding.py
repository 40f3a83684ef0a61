"""Shard sizes, slots and the law of the shuffle on small tables."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tableguard.llm.sharding import rows_to_cells, shuffle_into_shards

SCHEMA = "doc_id BIGINT, text STRING, shard STRING"


@pytest.mark.parametrize("n, block_rows", [(0, 10), (1, 10), (5, 10), (1000, 20), (1000, 100_000)])
def test_sizes_and_slots_are_exact(spark, n, block_rows):
    rows = [(i if i % 7 else None, "copy" if i % 3 else None, "x") for i in range(n)]
    out = shuffle_into_shards(spark.createDataFrame(rows, SCHEMA), 6, block_rows=block_rows).collect()
    assert Counter(tuple(r)[:3] for r in out) == Counter(rows)
    slots = {s: sorted(r.slot for r in out if r.shard_ == s) for s in range(6)}
    assert [len(slots[s]) for s in range(6)] == [n // 6 + (s < n % 6) for s in range(6)]
    assert all(v == list(range(len(v))) for v in slots.values())


def test_columns_with_names_of_the_operator_stay_as_they_are(spark):
    names = ["cell", "block", "order", "_cell", "_block", "_order", "slot"]
    df = spark.range(50).selectExpr("id", *[f"id * {k + 2} AS {name}" for k, name in enumerate(names)])
    out = shuffle_into_shards(df, 3, block_rows=10)
    assert out.columns == ["id", *names, "shard", "slot_"]
    assert sorted(tuple(r)[:8] for r in out.collect()) == [tuple(i * k for k in range(1, 9)) for i in range(50)]


def test_every_place_is_equally_likely(spark):
    df = spark.createDataFrame([(i, "t", "x") for i in range(2000)], SCHEMA).coalesce(1)
    out = [(r.doc_id, r.shard_, r.slot) for seed in range(3) for r in shuffle_into_shards(df, 4, seed, block_rows=200).collect()]
    place = np.array([s * 500 + k for _, s, k in out])
    assert abs(np.corrcoef([d for d, _, _ in out], place)[0, 1]) < 0.04
    quarters = Counter((d // 500, s) for d, s, _ in out)
    assert all(300 < n < 450 for n in quarters.values())  # 375 expected


def test_matrix_rows_fill_blocks_and_cells():
    blocks, cells = np.array([3, 0, 40, 7, 50]), np.array([20, 30, 50])
    matrix = np.array([rows_to_cells(b, blocks, cells, 9) for b in range(5)])
    assert (matrix.sum(0) == cells).all() and (matrix.sum(1) == blocks).all()


def test_counts_of_billions_of_rows():
    blocks, cells = np.full(32, 125_000_000), np.array([*[100_000_000] * 20, *[200_000_000] * 10])
    matrix = np.array([rows_to_cells(b, blocks, cells, 9) for b in range(32)])
    assert (matrix.sum(0) == cells).all() and (matrix.sum(1) == blocks).all()
    assert (abs(matrix - cells / 32) < 6 * np.sqrt(cells / 32)).all()
