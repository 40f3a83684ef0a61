"""Following links between rows to where they end."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.session import cut_lineage, written


def follow_to_end(links: DataFrame) -> DataFrame:
    """Follow `(node, ptr)` links: for every node, `end` and the `hops` to it.

    `ptr` is another node, or NULL where a chain ends. Each round replaces a
    node's pointer by its pointer's pointer, so a chain of length L takes
    about log2(L) joins. A pointer carries whether it has arrived, and nodes
    whose pointer has don't join again: the end of a long chain, at which
    all its nodes point at last, is never a join key for them. A cycle has no
    end and raises an error.
    """
    links = cut_lineage(links.select("node", "ptr"))
    ends = links.where("ptr is null")
    state = cut_lineage(
        links.where("ptr is not null")
        .join(ends.select(F.col("node").alias("ptr"), F.lit(True).alias("_end")), "ptr", "left")
        .select("node", "ptr", F.lit(1).cast("bigint").alias("hops"), F.col("_end").isNotNull().alias("arrived"))
    )
    n_links = state.count()
    finished, active = [state.where("arrived")], state.where("not arrived")
    while (longest := active.agg(F.max("hops")).first()[0]) is not None:
        if longest > n_links:
            raise ValueError("the links form a cycle")
        target = reduce(DataFrame.unionByName, [*finished, active]).select(
            F.col("node").alias("ptr"), F.col("ptr").alias("_ptr"), F.col("hops").alias("_hops"), F.col("arrived").alias("_arrived")
        )
        step = cut_lineage(active.join(target, "ptr").select(
            "node", F.col("_ptr").alias("ptr"), (F.col("hops") + F.col("_hops")).alias("hops"), F.col("_arrived").alias("arrived")
        ))
        finished.append(step.where("arrived"))
        active = step.where("not arrived")
    walked = reduce(DataFrame.unionByName, finished).select("node", F.col("ptr").alias("end"), "hops")
    return walked.unionByName(ends.select("node", F.col("node").alias("end"), F.lit(0).cast("bigint").alias("hops")))


def greatest_ahead(links: DataFrame) -> DataFrame:
    """`(node, greatest)`: the greatest `value` among the nodes that `(node, ptr, value)` links lead a node to.

    The node itself doesn't count; NULL values don't either. Each round doubles
    the stretch that a node knows, so a chain of length L takes about log2(L)
    joins. Nodes that know their whole chain don't join again. A cycle raises an error.
    """
    links = cut_lineage(links.select("node", "ptr", "value"))
    ahead = links.select(F.col("node").alias("ptr"), F.col("ptr").isNull().alias("_end"), F.col("value").alias("greatest"))
    state = cut_lineage(links.select("node", "ptr").join(ahead, "ptr").select("node", F.when(~F.col("_end"), F.col("ptr")).alias("ptr"), "greatest"))
    finished, active = [state.where("ptr is null")], state.where("ptr is not null")
    for _ in range(state.count().bit_length() + 1):
        if active.isEmpty():
            return reduce(DataFrame.unionByName, finished).select("node", "greatest")
        target = reduce(DataFrame.unionByName, [*finished, active]).select(
            F.col("node").alias("ptr"), F.col("ptr").alias("_ptr"), F.col("greatest").alias("_greatest"))
        step = cut_lineage(active.join(target, "ptr").select(
            "node", F.col("_ptr").alias("ptr"), F.greatest("greatest", "_greatest").alias("greatest")))
        finished.append(step.where("ptr is null"))
        active = step.where("ptr is not null")
    raise ValueError("the links form a cycle")


def on_chains(links: DataFrame, starts: DataFrame) -> DataFrame:
    """The nodes that chains of `(node, ptr)` links pass, each from a `node` of `starts` on, that one included.

    Links of 1, 2, 4, ... hops are laid first. Taken from the longest down,
    each kind at most doubles the nodes known to be on a chain. A cycle raises an error.
    """
    jumps = [cut_lineage(links.where("ptr is not null").select("node", "ptr"))]
    n_links = jumps[0].count()
    while not jumps[-1].isEmpty():
        if len(jumps) > n_links.bit_length() + 1:
            raise ValueError("the links form a cycle")
        far = jumps[-1].select(F.col("node").alias("ptr"), F.col("ptr").alias("_ptr"))
        jumps.append(cut_lineage(jumps[-1].join(far, "ptr").select("node", F.col("_ptr").alias("ptr"))))
    passed = starts.select("node").distinct()
    for jump in reversed(jumps):
        passed = cut_lineage(passed.unionByName(jump.join(passed, "node").select(F.col("ptr").alias("node"))).distinct())
    return passed


def best_behind(links: DataFrame) -> DataFrame:
    """`(node, best)`: the greatest `value` among a node and all nodes that `(node, ptr, value)` links lead to it from.

    Each round doubles the distance from which values have arrived, after
    which a node's pointer is its pointer's pointer. A cycle raises an error.
    """
    state = written(links.select("node", "ptr", F.col("value").alias("best")))
    for _ in range(state.count().bit_length() + 1):
        active = state.where("ptr is not null")
        if active.isEmpty():
            return state.select("node", "best")
        ahead = active.select(F.col("node").alias("ptr"), F.col("ptr").alias("_ptr"))
        jumped = active.select("node", "ptr").join(ahead, "ptr").select("node", F.col("_ptr").alias("ptr"))
        arriving = active.select(F.col("ptr").alias("node"), "best")
        state = written(state.select("node", "best").unionByName(arriving).unionByName(jumped, allowMissingColumns=True)
                            .groupBy("node").agg(F.max("ptr").alias("ptr"), F.max("best").alias("best")))
    raise ValueError("the links form a cycle")
