"""The corpus pipeline: from raw documents to token counts, one written table per stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.llm import bpe, decontamination, jaccard_join, line_dedup, quality
from tableguard.llm.queries import tokenizer_file
from tableguard.llm.text import read_documents
from tableguard.session import cut_lineage, work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host is not full of failures. Texts are measured once."""
    metrics = cut_lineage(quality.with_metrics(docs))
    return quality.judge(metrics, quality.host_verdicts(metrics)).where("kept").select(docs.columns)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without boilerplate lines; those that held nothing else go."""
    cleaned = line_dedup.remove_boilerplate(docs)
    left = (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cleaned.where(left).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; those without an id stay."""
    groups = jaccard_join.link_documents(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id is null")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_documents(spark, data_dir, "benchmark")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids, ready for training."""
    return bpe.encode_documents(docs, tokenizer_file(), free=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_shared_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of a corpus folder, each reading what the one before wrote."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        path = work_dir(spark, f"{name.replace(' ', '-')}-{uuid.uuid4().hex[:8]}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
