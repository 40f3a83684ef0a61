"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.session import cut_lineage


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest of them, the node included.

    With `larger_only` all neighbours are looked at and the larger ones moved;
    otherwise only smaller neighbours are, and the node itself moves too.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = both.join(least, "a")
    if larger_only:
        pairs = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        pairs = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return pairs.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """`(node, root)` for every node of `edges` (`a`, `b`): the smallest node it is connected to.

    Neighbours are hung on ever smaller nodes until each component is a star
    around its smallest; paths shrink by half or more a round. Loops of one
    node and repeated edges don't matter.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        now = cut_lineage(_to_smallest(_to_smallest(now, True), False))
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(now.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"))
