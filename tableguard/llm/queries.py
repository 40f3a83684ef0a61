"""The document operators as jobs over the tables of one corpus folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.llm import (
    bpe, decontamination, jaccard_join, katz, line_dedup, manifest, packing, periodic_runs, quality, sharding, tool_calls,
    url_filter, warc,
)
from tableguard.llm.text import read_documents
from tableguard.session import cut_lineage, work_dir


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its rule counts, whether it fails by itself, and whether it stays."""
    metrics = cut_lineage(quality.with_metrics(read_documents(spark, data_dir)).select(
        "doc_id", "source", *quality.METRICS))
    return quality.judge(metrics, quality.host_verdicts(metrics)).select(
        "doc_id", "source", *quality.METRICS, "base_failed", "kept")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that several sites share."""
    docs = read_documents(spark, data_dir)
    return line_dedup.remove_boilerplate(docs).select("doc_id", "n_lines", "n_removed", "text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and describe each page's payload.

    A revisit is described by the payload of the response it refers to.
    """
    path = work_dir(spark, "archive")
    warc.write_archive(read_documents(spark, data_dir, "pages"), path)
    read = warc.read_archive(spark, path).select(
        "page_id", "url", "record_type", "refers_to", F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"))
    read = cut_lineage(read)
    responses = read.where("record_type = 'response'")
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    stored = responses.join(revisits.select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi").select(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    return responses.unionByName(revisits.join(stored, "refers_to", "left")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest id."""
    return jaccard_join.link_documents(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and how alike they are."""
    found = decontamination.find_leaks(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
    return found.drop("row")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return katz.score_documents(read_documents(spark, data_dir), held_out, work_dir(spark, "katz"))


TOOLS = {
    "search": {"query": "STRING", "limit": "BIGINT?"},
    "summarize": {"source": "OBJECT", "max_words": "BIGINT"},
}


def format_tool_chats(messages: DataFrame) -> DataFrame:
    """Chats with search and summary tools as ordered lines of canonical JSON."""
    return tool_calls.link_tool_calls(messages, TOOLS)


URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}


def filter_pages(pages: DataFrame) -> DataFrame:
    """The verdict on every page's url, by the longest rule or else by links."""
    return url_filter.judge_pages(pages, URL_RULES)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order in 24 shards of equal row counts, as digests."""
    sharded = sharding.shuffle_into_shards(read_documents(spark, data_dir), n_shards=24)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return sharded.select(
        "doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as token count and digests."""
    tokenizer = tokenizer_file()
    encoded = bpe.encode_documents(read_documents(spark, data_dir).select("doc_id", "text"), tokenizer)
    return bpe.decode_documents(encoded.drop("text"), tokenizer).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 1,024 tokens, piece by piece, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: how many runs of repeated words it has, the one with most repeats, and digests of all runs and of what is left."""
    found = periodic_runs.collapse_runs(docs)
    # Among equal shares of length and period the first start wins, then the shorter period.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length"),
        (-F.col("most.period")).alias("period"),
        F.floor(1000 * F.col("most.length") / -F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def verified_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of all documents, and whether `claimed_text` stands up to it in place of each `text`."""
    values = lambda text: manifest.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    rows = docs.select("doc_id", "lang", values("text").alias("leaf"), values("claimed_text").alias("claimed"))
    proved = manifest.with_proofs(rows, "lang", "doc_id").withColumn("folded_root", manifest.fold(F.col("claimed"), F.col("proof")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof_text(F.col("proof")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
