"""Declared columns against live ones, and tables that were probably only renamed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.functions.text import WHITE_SPACE, norm_lower
from tableguard.operators import inventory as I
from tableguard.session import cut_lineage


def plain_type(type_: Column | str) -> Column:
    """A column type as types compare: lower case, without white space."""
    return F.lower(F.regexp_replace(type_, WHITE_SPACE, ""))


def declared_columns(repositories: DataFrame, declared: DataFrame) -> DataFrame:
    """`repo_id, table_name, pos, column_name, data_type` of every effective declaration."""
    entries = I.latest_declarations(repositories, declared).select("repo_id", "table_name", F.posexplode("columns").alias("pos", "c"))
    return entries.select("repo_id", "table_name", "pos", norm_lower("c.name").alias("column_name"), plain_type("c.type").alias("data_type"))


def live_columns(repositories: DataFrame, live: DataFrame, columns: DataFrame) -> DataFrame:
    """The same of every table in each repository's latest listing."""
    latest = I.repository_scopes(repositories).join(I.latest_listing(live), ["catalog", "database"]).select("repo_id", "listing_id", "table_name")
    return latest.join(columns, ["listing_id", "table_name"]).select(
        "repo_id", norm_lower("table_name").alias("table_name"), "pos", norm_lower("column_name").alias("column_name"),
        plain_type("data_type").alias("data_type"))


def column_drift(repositories: DataFrame, declared: DataFrame, live: DataFrame, columns: DataFrame) -> DataFrame:
    """Columns that only one side has, or that both have with different types.

    Tables that aren't listed, couldn't be described, or declare no columns are
    left out. A repeated column counts with its first type, and an unknown type
    differs from none. Nothing is changed in any table.
    """
    sides = {"declared": declared_columns(repositories, declared), "live": live_columns(repositories, live, columns)}
    both = sides["declared"].select("repo_id", "table_name").intersect(sides["live"].select("repo_id", "table_name"))
    rows = [df.withColumn("side", F.lit(side)) for side, df in sides.items()]
    first = lambda side: F.min(F.when(F.col("side") == side, F.struct("pos", "data_type"))).alias(side)
    pairs = rows[0].unionByName(rows[1]).where("column_name is not null").join(both, ["repo_id", "table_name"], "left_semi").groupBy(
        "repo_id", "table_name", "column_name").agg(first("declared"), first("live"))
    drift = (
        F.when(F.col("live").isNull(), "MISSING").when(F.col("declared").isNull(), "EXTRA")
        .when(F.col("declared.data_type") != F.col("live.data_type"), "TYPE"))
    return pairs.select(
        "repo_id", "table_name", "column_name", drift.alias("drift"), F.col("declared.data_type").alias("declared_type"),
        F.col("live.data_type").alias("live_type")).where("drift is not null")


def _rare_first(tables: DataFrame, min_similarity: float) -> DataFrame:
    """Each table once per column that it must share with any table similar enough.

    Of `n` columns at least the share `min_similarity` has to be found in the
    other table, so one of the rarest few is.
    """
    often = tables.select("repo_id", F.explode("columns").alias("c")).groupBy("repo_id", "c").agg(F.count(F.lit(1)).alias("often"))
    columns = tables.select("repo_id", "side", "table_name", F.size("columns").alias("n"), F.explode("columns").alias("c"))
    ranked = columns.join(often, ["repo_id", "c"]).groupBy("repo_id", "side", "table_name", "n").agg(
        F.sort_array(F.collect_list(F.struct("often", "c"))).alias("ranked"))
    length = (F.col("n") - F.ceil(F.col("n") * min_similarity - 1e-9) + 1).cast("int")
    return ranked.select("repo_id", "side", "table_name", F.explode(F.slice("ranked", F.lit(1), length)["c"]).alias("c"))


def renamed_drift(
    repositories: DataFrame, declared: DataFrame, live: DataFrame, columns: DataFrame, min_similarity: float = 0.75,
) -> DataFrame:
    """Missing declared tables paired with extra tables that have their columns.

    Similarity is the share of common columns, by name and type, in all columns
    of the two. Pairs are chosen from the most similar down, ties by name, and
    no table is in two. This takes rounds: in each, all pairs that are
    the best left for both their tables are chosen at once.
    """
    column = F.when(F.col("column_name").isNotNull() & F.col("data_type").isNotNull(), F.struct("column_name", "data_type"))
    with_columns = lambda tables, rows, side: rows.join(tables.select("repo_id", "table_name"), ["repo_id", "table_name"], "left_semi").groupBy(
        "repo_id", "table_name").agg(F.collect_set(column).alias("columns")).withColumn("side", F.lit(side))
    tables = cut_lineage(
        with_columns(I.missing_tables(repositories, declared, live), declared_columns(repositories, declared), "missing").unionByName(
            with_columns(I.extra_tables(repositories, declared, live), live_columns(repositories, live, columns), "extra")))
    keys = _rare_first(tables, min_similarity)
    of = lambda df, side, *cols: df.where(F.col("side") == side).select("repo_id", F.col("table_name").alias(side), *cols)
    met = of(keys, "missing", "c").join(of(keys, "extra", "c"), ["repo_id", "c"]).select("repo_id", "missing", "extra").distinct()
    full = met.join(of(tables, "missing", F.col("columns").alias("a")), ["repo_id", "missing"]).join(
        of(tables, "extra", F.col("columns").alias("b")), ["repo_id", "extra"])
    left = cut_lineage(full.select("repo_id", "missing", "extra", (
        F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))).alias("similarity")).where(F.col("similarity") >= min_similarity))

    chosen = left.limit(0)
    while not left.isEmpty():
        order = F.struct((-F.col("similarity")).alias("s"), "missing", "extra")
        best = lambda side: left.groupBy("repo_id", side).agg(F.min(order).alias(f"best_{side}"))
        picked = cut_lineage(left.join(best("missing"), ["repo_id", "missing"]).join(best("extra"), ["repo_id", "extra"]).where(
            (order == F.col("best_missing")) & (order == F.col("best_extra"))).select(left.columns))
        chosen = chosen.unionByName(picked)
        left = cut_lineage(left.join(picked, ["repo_id", "missing"], "left_anti").join(picked, ["repo_id", "extra"], "left_anti"))
    return chosen.select("repo_id", F.col("missing").alias("missing_table"), F.col("extra").alias("extra_table"), "similarity")
