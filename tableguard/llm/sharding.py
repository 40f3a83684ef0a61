"""A uniform random order of all rows, dealt into shards of exact sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableguard.llm.text import free_name


NUMPY_ROWS = 1_000_000_000  # numpy draws hypergeometric counts from fewer rows only


def draw(rng: np.random.Generator, room: np.ndarray, n: int) -> np.ndarray:
    """How many of `n` rows, drawn without replacement, come from each cell.

    Large totals are halved first. Two binomial counts with one probability
    are hypergeometric when they add up to `n`, so pairs are drawn until one does.
    """
    total = int(room.sum())
    if total < NUMPY_ROWS:
        return rng.multivariate_hypergeometric(room, n, method="marginals")
    if len(room) == 1:
        return np.array([n])
    mid = len(room) // 2
    left = int(room[:mid].sum())
    while True:
        a, b = rng.binomial(left, n / total, 100_000), rng.binomial(total - left, n / total, 100_000)
        fits = np.flatnonzero(a + b == n)
        if len(fits):
            k = int(a[fits[0]])
            return np.concatenate([draw(rng, room[:mid], k), draw(rng, room[mid:], n - k)])


def rows_to_cells(block: int, block_rows: np.ndarray, cell_rows: np.ndarray, seed: int) -> np.ndarray:
    """How many rows of one block go to each cell: a row of the communication matrix.

    A uniform shuffle sends multivariate hypergeometric counts from blocks to
    cells. They are drawn by halving the range of blocks: each half takes its
    share of every cell. The draws depend on the seed and the range only, so
    each task derives its own row and all rows together fill every cell exactly.
    """
    lo, hi, room = 0, len(block_rows), cell_rows
    while hi - lo > 1:
        mid = (lo + hi) // 2
        first = draw(np.random.default_rng([seed, lo, hi]), room, int(block_rows[lo:mid].sum()))
        lo, hi, room = (lo, mid, first) if block < mid else (mid, hi, room - first)
    return room


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, block_rows: int = 100_000, shard: str = "shard", slot: str = "slot"
) -> DataFrame:
    """`df` with `shard` (from 0) and `slot`, the row's place in its shard (gapless from 0).

    Every order of the rows is equally likely and shard sizes differ by one row
    at most. Rows are first dealt into blocks by content, then each block
    permutes its rows and sends exact, randomly drawn counts to the cells, of
    which each shard has one or more; each cell permutes what it gets. A
    lost task repeats the same draws. Blocks and cells hold about `block_rows`
    rows, so no task holds a shard. Equal rows, nulls and map-free columns of
    any type are fine; equal rows may trade places.
    """
    shard, slot = free_name(df, shard), free_name(df, slot)
    cell, block, order = (free_name(df, name) for name in ("cell", "block", "order"))
    # Copies of one row are many only when the whole row repeats, and then they are one block's.
    content = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], F.lit(seed))
    # The block and the order inside it use different parts of the hash.
    tagged = df.withColumn(order, content)
    n_rows = tagged.count()
    n_blocks = max(1, -(-n_rows // block_rows))
    n_blocks = max(n_blocks, min(n_rows, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    tagged = tagged.withColumn(block, F.pmod(F.xxhash64(order, F.lit(1)), F.lit(n_blocks)).cast("int"))
    counted = {r[block]: r["n"] for r in tagged.groupBy(block).agg(F.count(F.lit(1)).alias("n")).collect()}
    in_block = np.array([counted.get(b, 0) for b in range(n_blocks)], dtype=np.int64)
    bins = max(1, -(-n_rows // (n_shards * block_rows)))
    in_shard = n_rows // n_shards + (np.arange(n_shards) < n_rows % n_shards)
    in_cell = (in_shard[:, None] // bins + (np.arange(bins) < in_shard[:, None] % bins)).ravel()

    def deal(batches):
        import pyarrow as pa

        at, left = None, None
        for batch in batches:
            blocks = batch.column(block).to_numpy()
            found = [np.empty(0, np.int32)]
            for run in np.split(blocks, np.flatnonzero(np.diff(blocks)) + 1):
                if len(run) and run[0] != at:
                    at = int(run[0])
                    cells = np.repeat(np.arange(len(in_cell), dtype=np.int32), rows_to_cells(at, in_block, in_cell, seed))
                    left = np.random.default_rng([seed, at]).permutation(cells)
                if len(run):
                    found.append(left[:len(run)])
                    left = left[len(run):]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(found))], names=[*batch.schema.names, cell])

    dealt = tagged.repartition(n_blocks, block).sortWithinPartitions(block, order).mapInArrow(
        deal, T.StructType([*tagged.schema.fields, T.StructField(cell, T.IntegerType())]))
    place = F.row_number().over(Window.partitionBy(cell).orderBy(F.xxhash64(order, F.lit(2)), order)) - 1
    to, bin_no = F.floor(F.col(cell) / bins), F.col(cell) % bins
    # The bins of a shard follow each other; the first ones hold a row more where it doesn't divide.
    rows = F.lit(n_rows // n_shards) + (to < n_rows % n_shards).cast("int")
    before = bin_no * F.floor(rows / bins) + F.least(bin_no, rows % bins)
    return dealt.withColumn(slot, (place + before).cast("long")).withColumn(shard, to.cast("int")).select(
        *[F.col(f"`{c}`") for c in df.columns], shard, slot)
