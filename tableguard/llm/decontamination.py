"""Documents that hold a benchmark item, found by the fingerprints of item-sized windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.llm.text import free_name, let, words
from tableguard.session import cut_lineage

SIZE = 5  # words in a shingle
BLOCKS, NEAR = 8, 2  # a fingerprint's blocks of bits, and how many bits may differ in one of them


def shingle_hashes(w: Column) -> Column:
    """The hash of each run of five words, repeats included; none for fewer words."""
    return F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (SIZE - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*[F.get(w, i + k) for k in range(SIZE)]))


def simhash(hashes: Column) -> Column:
    """A 64-bit fingerprint: each bit is what most of the hashes have there."""
    return let(hashes, lambda hs: F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
        lambda done, bit: done.bitwiseOR(F.call_function("shiftleft", (
            F.aggregate(hs, F.lit(0), lambda n, h: n + F.bit_get(h, bit).cast("int")) * 2 > F.size(hs)
        ).cast("long"), bit))))


def blocks(prints: Column, near: int = 0) -> Column:
    """`(block, bits)` of a fingerprint's blocks, with all values that differ in up to `near` bits."""
    width = 64 // BLOCKS
    values = F.sequence(F.lit(0), F.lit(2**width - 1))

    def block(k: int) -> Column:
        bits = F.shiftrightunsigned(prints, width * k).bitwiseAND(F.lit(2**width - 1)).cast("int")
        alike = F.filter(values, lambda v: F.bit_count(v.bitwiseXOR(bits)) <= near) if near else F.array(bits)
        return F.transform(alike, lambda v: F.struct(F.lit(k).alias("block"), v.alias("bits")))

    return F.flatten(F.array(*map(block, range(BLOCKS))))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists; a shingle weighs as often as it occurs."""
    count = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    both = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, h: n + F.least(count(a, h), count(b, h)))
    return let(both, lambda n: n / (F.size(a) + F.size(b) - n))


def window_starts(hits: Column, size: Column, n: Column, min_similarity: float) -> Column:
    """Where a window of `n` words may be as similar as an item of `n` words; a text of fewer words is one window.

    `hits` are the places of shingles that the item has too. Two lists of
    shingles are similar enough only if they share a certain number, so the
    window must hold as many hits.
    """
    width = F.least(size, n) - (SIZE - 1)
    need = F.ceil((width + n - (SIZE - 1)) * (min_similarity / (1 + min_similarity)) - 1e-9).cast("int")
    last = F.greatest(size - n, F.lit(0))

    def around(at: Column, i: Column, need: Column, width: Column, last: Column) -> Column:
        low = F.greatest(F.get(at, i + need - 1) - width + 1, F.lit(0))
        high = F.least(F.get(at, i), last)
        return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))

    return let(F.struct(F.sort_array(hits).alias("at"), need.alias("need"), width.alias("width"), last.alias("last")), lambda w: F.when(
        F.size(w["at"]) >= w["need"], F.array_distinct(F.flatten(F.transform(
            F.sequence(F.lit(0), F.size(w["at"]) - w["need"]), lambda i: around(w["at"], i, w["need"], w["width"], w["last"]))))))


def find_leaks(
    docs: DataFrame, items: DataFrame, min_similarity: float = 0.75, text: str = "text", doc_id: str = "doc_id",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """`row, doc_id, item_id, start, n_words, distance, similarity` for each item a document holds.

    A window of as many words as the item has, or a whole document that is
    shorter, counts as the item when their five-word shingles are similar
    enough, in whatever order. Windows that hold enough of an item's shingles
    get a fingerprint, and are compared exactly with the item when a block of
    it is nearly equal to the item's. So it is for every two fingerprints that
    differ in up to 23 of 64 bits. Those of similar windows differ in about 11,
    which leaves out a few in a hundred thousand at the very threshold.
    The most similar window is returned; of several the one with most words in
    the item's places, then the first.
    `distance` counts the bits that differ, `row` is the hash of id and text.
    Case doesn't count. Items and documents of fewer than five words, null or
    empty, match nothing.
    """
    lower = lambda c: words(F.lower(F.col(c)))
    known = items.select(F.col(item_id).alias("item_id"), lower(item_text).alias("item")).where(F.size("item") >= SIZE)
    known = cut_lineage(known.distinct().withColumns({
        "item_key": F.xxhash64("item_id", "item"), "n": F.size("item"), "shingles": shingle_hashes(F.col("item")),
        "print": simhash(shingle_hashes(F.col("item")))}))
    parts = known.select("item_key", "n", F.explode(F.array_distinct("shingles")).alias("hash"))

    row = F.xxhash64(F.col(doc_id), F.col(text)).alias("row")
    hashes = docs.select(row, let(lower(text), lambda w: F.struct(shingle_hashes(w).alias("h"), F.size(w).alias("size"))).alias("s"))
    hits = hashes.select("row", "s.size", F.posexplode("s.h").alias("at", "hash")).join(parts, "hash")
    starts = window_starts(F.collect_set("at"), F.first("size"), F.col("n"), min_similarity)
    windows = cut_lineage(hits.groupBy("row", "item_key", "n").agg(starts.alias("starts")).select(
        "row", "item_key", "n", F.explode("starts").alias("start")))

    # A text's windows are cut from it together; their number is bounded by its words and the items it may hold.
    wanted = windows.groupBy("row").agg(F.collect_list(F.struct("item_key", "start", "n")).alias("cuts"))
    held = docs.select(row, F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(wanted, "row")
    cut = held.select("row", "doc_id", let(lower("text"), lambda w: F.transform("cuts", lambda c: F.struct(
        c["item_key"].alias("item_key"), c["start"].alias("start"), F.slice(w, c["start"] + 1, c["n"]).alias("window")))).alias("cuts"))
    cut = cut_lineage(cut.select("row", "doc_id", F.inline("cuts")).distinct().withColumn("key", F.xxhash64("window", "item_key")))

    # Equal windows of many documents are compared once.
    distinct = cut_lineage(cut.groupBy("key").agg(F.first("window").alias("window"), F.first("item_key").alias("item_key")).withColumn(
        "seen", simhash(shingle_hashes(F.col("window")))))
    near = distinct.select("key", "item_key", F.inline(blocks(F.col("seen")))).join(
        known.select("item_key", F.inline(blocks(F.col("print"), NEAR))), ["item_key", "block", "bits"]).select("key").distinct()
    found = distinct.join(near, "key").join(known.select("item_key", "item_id", "item", "shingles", "print"), "item_key").withColumn(
        "similarity", let(shingle_hashes(F.col("window")), lambda w: similarity(w, F.col("shingles")))
    ).where(F.col("similarity") >= min_similarity).select(
        "key", "item_id", "similarity", F.bit_count(F.col("seen").bitwiseXOR(F.col("print"))).alias("distance"),
        F.size(F.filter(F.zip_with("window", "item", lambda a, b: a == b), lambda same: same)).alias("in_place"))
    best = F.max_by(F.struct("start", F.size("window").alias("n_words"), "distance", "similarity"), F.struct("similarity", "in_place", -F.col("start")))
    return cut.join(found, "key").groupBy("row", "doc_id", "item_id").agg(best.alias("best")).select("row", "doc_id", "item_id", "best.*")


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item."""
    leak = free_name(docs, "leak")
    leaks = cut_lineage(find_leaks(docs, items, text=text, doc_id=doc_id, **options).select(F.col("row").alias(leak)).distinct())
    return docs.join(leaks, F.xxhash64(F.col(doc_id), F.col(text)) == F.col(leak), "left_anti")
