"""Copied and near-copied migration scripts across the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.functions.text import collapse_ws
from tableguard.operators import scripts as S
from tableguard.session import cut_lineage


def duplicate_scripts(files: DataFrame) -> DataFrame:
    """Groups of scripts whose statement lists are identical.

    The body (statements joined by newlines) is reduced to its SHA-256 inside
    each file row, so the grouping shuffles 32-byte keys, not script texts.
    """
    d = S.spread(files).select("script_id", "repo_id", S.statements_of("text").alias("stmts"))
    bodies = d.where(F.size("stmts") > 0).select(
        "script_id", "repo_id",
        F.sha2(F.array_join("stmts", "\n"), 256).alias("body"),
        F.size("stmts").cast("int").alias("n_statements"),
    ).dropDuplicates(["script_id"])
    groups = bodies.groupBy("body", "n_statements").agg(
        F.min("script_id").alias("group_id"),
        F.count(F.lit(1)).alias("n_scripts"),
        F.countDistinct("repo_id").alias("n_repos"),
        F.array_sort(F.collect_list("script_id")).alias("script_ids"),
    )
    return groups.where(F.col("n_scripts") >= 2).select(
        "group_id", "n_scripts", "n_repos", "n_statements", "script_ids"
    )


def statement_sets(files: DataFrame, min_size: int = 3) -> DataFrame:
    """Per distinct script, the sorted set of 64-bit hashes of its distinct
    statements (white space collapsed, case kept), computed inside the row."""
    d = S.spread(files).select(
        "script_id",
        F.array_sort(F.array_distinct(F.transform(S.statements_of("text"), lambda s: F.xxhash64(collapse_ws(s))))).alias("set"),
    )
    return d.where(F.size("set") >= min_size).dropDuplicates(["script_id"])


def large_groups(members: DataFrame, block_rows: int) -> DataFrame:
    """`(g, n_blk)` of the groups with more than `block_rows` members: into how
    many blocks each is dealt. There is at most one such group per
    `block_rows` members, and partial sums count them."""
    sizes = members.groupBy("g").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("n_blk"))
    return sizes.where("n_blk > 1")


def expand_group_pairs(group_pairs: DataFrame, members: DataFrame, block_rows: int = 2048) -> DataFrame:
    """Expand pairs of groups `(ga, gb, ...)` into pairs of their members `(x, y, ...)`.

    `members` holds `(g, id)`. A pair `(g, g)` stands for every pair inside
    group g (each returned once, x < y). Large groups are dealt into blocks,
    and each pair of groups into cells, one per pair of blocks, before any
    member is joined. So members always meet under a group and a block, and no
    task handles more than about `block_rows` squared pairs of one cell.
    """
    large = large_groups(members, block_rows)
    mb = members.join(large, "g", "left").select(
        "g", "id", F.pmod(F.xxhash64("id"), F.coalesce("n_blk", F.lit(1))).cast("int").alias("blk"))
    extra = [c for c in group_pairs.columns if c not in ("ga", "gb")]
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.coalesce(n, F.lit(1)) - 1))
    cells = (
        group_pairs.join(large.select(F.col("g").alias("ga"), F.col("n_blk").alias("na")), "ga", "left")
        .join(large.select(F.col("g").alias("gb"), F.col("n_blk").alias("nb")), "gb", "left")
        .select("ga", "gb", *extra, "nb", blocks("na").alias("i"))
        .select("ga", "gb", *extra, "i", blocks("nb").alias("j"))
    )
    left = cells.join(mb.select(F.col("g").alias("ga"), F.col("blk").alias("i"), F.col("id").alias("x")), ["ga", "i"])
    right = cells.select("ga", "gb", "i", "j").join(
        mb.select(F.col("g").alias("gb"), F.col("blk").alias("j"), F.col("id").alias("y")), ["gb", "j"])
    pairs = left.join(right, ["ga", "gb", "i", "j"])
    return pairs.where((F.col("ga") != F.col("gb")) | (F.col("x") < F.col("y"))).select("x", "y", *extra)


def near_duplicate_scripts(
    files: DataFrame, threshold: float = 0.8, bands: int = 20, rows_per_band: int = 5, block_rows: int = 2048
) -> DataFrame:
    """Pairs of scripts whose statement sets have Jaccard similarity >= `threshold`.

    MinHash with `bands` x `rows_per_band` hash functions proposes candidates;
    signatures are minimum aggregates over exploded set elements, which run in
    generated code with map-side partial aggregation
    (a pair with similarity 0.9 shares a band with probability above 0.9999);
    every candidate is then verified exactly, so all returned pairs meet the
    threshold. Scripts with identical sets are collapsed first, so a block of
    copies is hashed and compared once. Pairs inside a band bucket, inside a
    set of copies and across two similar sets are all expanded blockwise
    (`expand_group_pairs`), so neither a popular bucket nor a script copied
    into a large share of the corpus is handled by one task.
    """
    sets = cut_lineage(statement_sets(files).withColumn(
        "set_key", F.sha2(F.array_join(F.transform("set", lambda h: h.cast("string")), ","), 256)
    ))
    uniq = sets.groupBy("set_key").agg(F.min("script_id").alias("set_id"), F.first("set").alias("set"))
    copies = sets.select(F.col("set_key").alias("g"), F.col("script_id").alias("id"))
    n_hash = bands * rows_per_band
    elements = uniq.select("set_id", F.explode("set").alias("h"))
    signature = elements.groupBy("set_id").agg(
        *[F.min(F.xxhash64("h", F.lit(i))).alias(f"m{i}") for i in range(n_hash)]
    )
    band_keys = F.array(*[
        F.xxhash64(F.lit(b), *[F.col(f"m{b * rows_per_band + k}") for k in range(rows_per_band)])
        for b in range(bands)
    ])
    in_bucket = cut_lineage(signature.select(F.explode(band_keys).alias("g"), F.col("set_id").alias("id")))
    buckets = in_bucket.groupBy("g").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select(
        F.col("g").alias("ga"), F.col("g").alias("gb")
    )
    cands = expand_group_pairs(buckets, in_bucket.join(buckets.select(F.col("ga").alias("g")), "g", "left_semi"),
                               block_rows).select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()
    sa = uniq.select(F.col("set_id").alias("a"), F.col("set").alias("sa"), F.col("set_key").alias("ga"))
    sb = uniq.select(F.col("set_id").alias("b"), F.col("set").alias("sb"), F.col("set_key").alias("gb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    scored = cands.join(sa, "a").join(sb, "b").withColumn(
        "jaccard", inter / (F.size("sa") + F.size("sb") - inter)
    ).where(F.col("jaccard") >= threshold).select("ga", "gb", "jaccard")
    same = copies.groupBy("g").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select(
        F.col("g").alias("ga"), F.col("g").alias("gb"), F.lit(1.0).alias("jaccard")
    )
    pairs = expand_group_pairs(scored.unionByName(same), copies, block_rows)
    return pairs.select(
        F.least("x", "y").alias("script_a"), F.greatest("x", "y").alias("script_b"), F.col("jaccard").cast("double")
    )
