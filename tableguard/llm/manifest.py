"""A Merkle tree over the rows of a table, with a proof for every row.

The rows of a group are the leaves of one tree, and the roots of all groups are
the leaves of the tree above them. Up to eight neighbouring nodes have a common
parent: the SHA-256 of their hexadecimal digests, one behind the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.llm.text import free_name
from tableguard.operators.ordering import row_numbers
from tableguard.session import cut_lineage

FAN = 8
LOW = 3  # levels that a block of leaves derives by itself


def field(value: Column) -> Column:
    """A value as text that can't be mistaken for another, whatever stands next to it."""
    text = value.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf_digest(*values: Column) -> Column:
    """The digest of a row with these values."""
    return F.sha2(F.concat(*map(field, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof behind each other, from the leaf's neighbours up."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def _width(n: Column, level: int) -> Column:
    """How many nodes a tree of `n` leaves has at a level."""
    return F.floor((n - 1) / FAN**level) + 1


def _joined(nodes: Column) -> Column:
    """The digests of `(at, node)` structs in order."""
    return F.array_join(F.transform(F.sort_array(nodes), lambda s: s["node"]), "")


def _blocks(leaves: DataFrame) -> DataFrame:
    """Leaves in blocks of neighbours, as `tree, block, n, rows`, and the nodes above them as `level0` to `level3`."""
    placed = row_numbers(leaves, ["tree"], ["order", "leaf"], "at")
    blocks = placed.groupBy("tree", F.floor((F.col("at") - 1) / FAN**LOW).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "leaf", "row"))).alias("rows"))
    sizes = placed.groupBy(F.col("tree").alias("of")).agg(F.max("at").alias("n"))
    blocks = blocks.join(sizes, F.col("tree") == F.col("of")).select("tree", "block", "n", "rows", F.col("rows.leaf").alias("level0"))
    for k in range(LOW):
        nodes = F.col(f"level{k}")
        parents = F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(FAN)), lambda i: F.sha2(F.array_join(F.slice(nodes, i, FAN), ""), 256))
        blocks = blocks.withColumn(f"level{k + 1}", F.when(_width(F.col("n"), k) > 1, parents).otherwise(nodes))
    return cut_lineage(blocks)


def _upper_nodes(blocks: DataFrame, top: int) -> DataFrame:
    """`tree, n, level, at, node` of all nodes that are in no block's own part but at its top."""
    level = blocks.select("tree", "n", F.lit(LOW).alias("level"), F.col("block").alias("at"), F.col(f"level{LOW}")[0].alias("node"))
    found = level
    for k in range(LOW, top):
        level = cut_lineage(level.where(_width(F.col("n"), k) > 1).groupBy("tree", "n", F.floor(F.col("at") / FAN).alias("up")).agg(
            _joined(F.collect_list(F.struct("at", "node"))).alias("text")
        ).select("tree", "n", F.lit(k + 1).alias("level"), F.col("up").alias("at"), F.sha2("text", 256).alias("node")))
        found = found.unionByName(level)
    return found


def _fetched(blocks: DataFrame, nodes: DataFrame, top: int) -> DataFrame:
    """`tree, block, upper`: the part of the proofs that a block's leaves share.

    Each block lists the places of the nodes that its proofs need and that it
    can't derive, every place once, and gets them in one join.
    """
    above = [F.struct(F.lit(k).alias("level"), F.floor(F.col("block") / FAN ** (k - LOW)).alias("own"), _width(F.col("n"), k).alias("wide"))
             for k in range(LOW, top)]
    paths = blocks.select("tree", "block", F.inline(F.array(*above)))
    first = F.col("own") - F.col("own") % FAN
    missing = paths.select("tree", "block", "level", "own", F.explode(
        F.sequence(first, F.least(first + FAN, F.col("wide")) - 1)).alias("at")).where("at != own")
    found = missing.join(nodes.select("tree", "level", "at", "node"), ["tree", "level", "at"])
    side = lambda where: _joined(F.collect_list(F.when(where, F.struct("at", "node"))))
    steps = found.groupBy("tree", "block", "level").agg(
        side(F.col("at") < F.col("own")).alias("before"), side(F.col("at") > F.col("own")).alias("after"))
    # A last node without neighbours still has a parent of its own.
    steps = paths.where("wide > 1").select("tree", "block", "level").join(steps, ["tree", "block", "level"], "left").fillna("", ["before", "after"])
    return steps.groupBy("tree", "block").agg(F.sort_array(F.collect_list(F.struct("level", "before", "after"))).alias("upper"))


def prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trees over `tree, order, leaf, row`: first `tree, row, proof` of each leaf, then `tree, root`."""
    blocks = _blocks(leaves)
    most, top = blocks.agg(F.max("n")).first()[0] or 1, LOW
    while most > FAN**top:
        top += 1
    nodes = cut_lineage(_upper_nodes(blocks, top))
    roots = nodes.where(F.floor((F.col("n") - 1) / F.pow(F.lit(float(FAN)), "level")) == 0).select("tree", F.col("node").alias("root"))

    def step(i: Column, k: int) -> Column:
        nodes, at = F.col(f"level{k}"), F.floor(i / FAN**k).cast("int")
        return F.when(_width(F.col("n"), k) > 1, F.struct(
            F.array_join(F.slice(nodes, at - at % FAN + 1, at % FAN), "").alias("before"),
            F.array_join(F.slice(nodes, at + 2, FAN - 1 - at % FAN), "").alias("after")))

    own = lambda i: F.filter(F.array(*[step(i, k) for k in range(LOW)]), lambda s: s.isNotNull())
    if top > LOW:
        blocks = blocks.join(_fetched(blocks, nodes, top), ["tree", "block"], "left")
        shared = F.transform(F.coalesce("upper", F.array()), lambda s: F.struct(s["before"].alias("before"), s["after"].alias("after")))
        proof = lambda i: F.concat(own(i), shared)
    else:
        proof = own
    return blocks.select("tree", F.inline(F.transform(
        "rows", lambda r, i: F.struct(r["row"].alias("row"), proof(i).alias("proof"))))), roots


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """`rows` with `subroot`, the root of their group's tree, the common `root`, and their `proof`.

    `leaf` names the column with each row's digest. Groups, and rows within a
    group, are ordered by value, null first. Rows that tie are ordered by digest, so
    equal tables have equal roots. The proof lists, from the leaf up, the
    digests `before` and `after` the node on the row's way to the root: `fold`
    turns it and the leaf into the root again, and any other leaf into
    something else. All columns are carried along, so select short ones.
    An empty table has no root and gives no rows.
    """
    column = lambda name: F.col(f"`{name}`")
    leaves = rows.select(
        field(column(group)).alias("tree"), column(group).alias("value"), column(order).alias("order"), column(leaf).alias("leaf"),
        F.struct(*map(column, rows.columns)).alias("row"))
    low, subroots = prove(leaves.drop("value"))
    values = leaves.select("tree", "value").distinct()
    high, root = prove(subroots.join(values, "tree").select(
        F.lit("").alias("tree"), F.col("value").alias("order"), F.col("root").alias("leaf"), F.struct("tree", "root").alias("row")))
    above = cut_lineage(high.join(root, "tree").select(
        F.col("row.tree").alias("tree"), F.col("row.root").alias("subroot"), "root", F.col("proof").alias("more")))
    return low.join(above, "tree").select(
        *[F.col("row")[c].alias(c) for c in rows.columns], F.col("subroot").alias(free_name(rows, "subroot")),
        F.col("root").alias(free_name(rows, "root")), F.concat("proof", "more").alias(free_name(rows, "proof")))
