"""Removal of boilerplate lines that many sites share."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.llm.text import BLANKS, free_name, let
from tableguard.session import cut_lineage


def _lines(text: str):
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _plain(line):
    """Lines are equal when their words are: outer blanks and run lengths don't count."""
    return F.trim(F.regexp_replace(line, BLANKS, " "))


def _line_hash(line):
    return F.xxhash64(_plain(line))


def line_spread(
    docs: DataFrame, min_sites: int, site: str = "source", text: str = "text", doc_id: str = "doc_id",
    long_words: int = 5, short_sites: int = 10, short_words: int = 2, short_docs: int = 100, lg_k: int = 10,
) -> DataFrame:
    """`(line_hash, first_doc)` of every line found on enough distinct sites.

    `min_sites` are enough for a line of `long_words` words, which hardly
    recurs by chance. Short sentences do, so shorter lines need `short_sites`
    too, and those of up to `short_words` words must also stand in `short_docs`
    rows, and hold a letter or digit: a lone bracket or rule is no boilerplate.

    Each line hash carries a HyperLogLog sketch of its sites; sketches merge
    in the aggregation, so a line on every page costs one small sketch per
    task. A sketch errs by about 1.04 / sqrt(2^lg_k): lines whose estimate
    lies within four such errors of the threshold are counted exactly, the
    others are decided by the estimate. Lines all on one site need no sketch.
    Rows without a site count for no site.
    """
    found = docs.where(F.col(site).isNotNull()).select(
        F.col(site).alias("site"), F.col(doc_id).alias("doc"),
        F.explode(F.array_distinct(F.transform(F.array_distinct(_lines(text)), _plain))).alias("line"))
    n_words = F.size(F.split("line", " "))
    found = found.where((F.col("line") != "") & ((n_words > short_words) | F.col("line").rlike(r"[\p{L}\p{N}]"))).select(
        "site", "doc", F.xxhash64("line").alias("line_hash"), n_words.alias("n_words"))
    # One row per line and site, with its first document; partial sums keep a common line small.
    per_site = cut_lineage(
        found.groupBy("line_hash").agg(
            F.min("doc").alias("first_doc"), F.min("site").alias("a"), F.max("site").alias("b"),
            F.hll_sketch_agg("site", lg_k).alias("sites"), F.max("n_words").alias("n_words"), F.count(F.lit(1)).alias("docs"),
        ).where((F.col("a") != F.col("b")) & ((F.col("n_words") > short_words) | (F.col("docs") >= short_docs))).select(
            "line_hash", "first_doc", F.hll_sketch_estimate("sites").alias("n"),
            F.when(F.col("n_words") >= long_words, min_sites).otherwise(max(min_sites, short_sites)).alias("need"))
    )
    slack = F.greatest(F.lit(1), F.ceil(F.col("need") * (4 * 1.04 / math.sqrt(2**lg_k))))
    sure = per_site.where(F.col("n") > F.col("need") + slack)
    near = per_site.where(F.abs(F.col("n") - F.col("need")) <= slack)
    exact = (
        found.join(near.select("line_hash", "need"), "line_hash")
        .groupBy("line_hash", "need", "site").agg(F.lit(1).alias("one"))
        .groupBy("line_hash", "need").agg(F.count("one").alias("n")).where("n >= need")
    )
    return sure.select("line_hash", "first_doc").unionByName(
        near.join(exact.select("line_hash"), "line_hash", "left_semi").select("line_hash", "first_doc"))


def remove_boilerplate(
    docs: DataFrame, min_sites: int = 4, site: str = "source", text: str = "text", doc_id: str = "doc_id", **spread
) -> DataFrame:
    """`docs` with shared lines cut out of `text`, plus `n_lines` and `n_removed`.

    A line found on `min_sites` sites, or more if it is short (`line_spread`),
    stays only in the document with the smallest id that holds it, so nothing
    is lost from the corpus as a whole.
    Null texts stay null. Rows repeated with one id are cleaned alike. Rows
    without an id lose every shared line that a row with an id holds.
    """
    shared = cut_lineage(line_spread(docs, min_sites, site, text, doc_id, **spread))
    # The same id and text lose the same lines, so the pair names the row.
    row_key = F.xxhash64(F.col(doc_id), F.col(text))
    hits = docs.select(
        row_key.alias("row"), F.col(doc_id).alias("doc"), F.posexplode(F.transform(_lines(text), _line_hash)).alias("at", "line_hash")
    ).join(shared, "line_hash")
    key, drop, kept = (free_name(docs, name) for name in ("row", "drop", "kept"))
    drops = hits.where(~F.col("doc").eqNullSafe(F.col("first_doc"))).groupBy(F.col("row").alias(key)).agg(F.collect_set("at").alias(drop))
    # Places are taken out as a set, so a text of many lines takes time in proportion.
    left = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(drop)), lambda i: F.get(lines, i))
    lines = F.when(F.col(drop).isNull(), _lines(text)).otherwise(let(_lines(text), left))
    joined = docs.withColumn(key, row_key).join(drops, key, "left")
    out = joined.withColumn(kept, let(lines, lambda k: F.struct(F.array_join(k, "\n").alias("text"), F.size(k).alias("n")))).withColumns({
        "n_lines": F.size(_lines(text)).cast("long"),
        "n_removed": (F.size(_lines(text)) - F.col(kept)["n"]).cast("long"),
    })
    return out.withColumn(text, F.when(F.col(text).isNotNull(), F.col(kept)["text"])).drop(key, drop, kept)
