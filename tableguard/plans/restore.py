"""Restoring tables when a commit is reverted, and what else that leaves wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.patterns import QUOTED_LITERAL
from tableguard.functions.text import parse_stamp
from tableguard.operators import tables as T
from tableguard.operators.audit import clean_audit
from tableguard.operators.backups import distinct_manifest
from tableguard.operators.commits import distinct_commits, is_revert_message, reverted_id_in_body
from tableguard.session import cut_lineage


def revert_restore_plan(commits: DataFrame, manifest: DataFrame) -> DataFrame:
    """For each revert commit, the earliest backup of every table the reverted
    commit backed up (by the id in the revert's body)."""
    return _restores(commits, manifest).drop("timestamp")


def _restores(commits: DataFrame, manifest: DataFrame) -> DataFrame:
    reverts = distinct_commits(commits).where(is_revert_message(F.col("message"))).select(
        "commit_id", reverted_id_in_body(F.col("message")).alias("reverted_commit_id")
    ).where(F.col("reverted_commit_id").isNotNull())
    best = distinct_manifest(manifest).groupBy(
        F.col("commit_id").alias("reverted_commit_id"), F.lower("original_table").alias("_key")
    ).agg(F.min(F.struct("timestamp", "backup_table", "catalog", "schema", "original_table")).alias("b"))
    return reverts.join(best, "reverted_commit_id").select(
        "commit_id", "reverted_commit_id", "b.catalog", "b.schema", "b.original_table", "b.backup_table", "b.timestamp"
    )


COPIES_INTO = (
    r"(?i)^(?:INSERT\s+(?:INTO|OVERWRITE)\s+(?:TABLE\s+)?|MERGE\s+INTO\s+|CREATE\s+(?:OR\s+REPLACE\s+)?TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?)"
    r"([^\s;,()]+)"
)


def copied_tables(audit: DataFrame, commits: DataFrame) -> DataFrame:
    """`repo_id, event_ts, source, target` of every successful statement that put rows of one table into another."""
    stmt = F.col("statement")
    plain = F.regexp_replace(stmt, QUOTED_LITERAL, "''")
    names = lambda words: F.regexp_extract_all(plain, F.lit(rf"(?i)\b(?:{words})\s+([^\s;,()]+)"), F.lit(1))
    sources = F.when(stmt.rlike(r"(?i)^MERGE\b"), names("FROM|JOIN|USING")).otherwise(names("FROM|JOIN"))
    repo = distinct_commits(commits).select("commit_id", "repo_id")
    return clean_audit(audit).where((F.col("action") == "EXECUTE") & (F.col("status") == "SUCCESS") & stmt.rlike(COPIES_INTO)).join(
        repo, "commit_id").select(
        "repo_id", "event_ts", F.lower(F.regexp_extract(stmt, COPIES_INTO, 1)).alias("target"), F.explode(sources).alias("source")
    ).withColumn("source", F.lower("source")).distinct()


def restore_impact(commits: DataFrame, manifest: DataFrame, audit: DataFrame) -> DataFrame:
    """Tables that hold rows from contents that a revert's restore threw away, with the time they first took some in.

    A restore discards what its table held between the backup and the revert's
    push. What was copied out of it in that time, or later out of a table that
    had taken some in, spreads from table to table. Each round follows only
    tables that were reached first, or earlier than known before.
    """
    c = distinct_commits(commits)
    restores = _restores(commits, manifest).join(c.select("commit_id", "pushed_at"), "commit_id").join(
        c.select(F.col("commit_id").alias("reverted_commit_id"), "repo_id"), "reverted_commit_id").select(
        "commit_id", F.col("original_table").alias("restored_table"), "repo_id", "pushed_at",
        F.lower("original_table").alias("source"), parse_stamp("timestamp").alias("since"))
    copies = cut_lineage(copied_tables(audit, commits))
    restore = ["commit_id", "restored_table", "repo_id", "pushed_at"]

    def next_tables(reached: DataFrame, from_start: bool) -> DataFrame:
        later = F.col("event_ts") >= F.col("since") if from_start else F.col("event_ts") > F.col("since")
        return reached.join(copies, ["repo_id", "source"]).where(
            later & (F.col("event_ts") <= F.col("pushed_at")) & (F.col("target") != F.lower("restored_table"))
        ).groupBy(*restore, "target").agg(F.min("event_ts").alias("first_at"))

    known = newest = cut_lineage(next_tables(restores, True))
    while not newest.isEmpty():
        found = next_tables(newest.withColumnsRenamed({"target": "source", "first_at": "since"}), False)
        before = known.select("commit_id", "restored_table", "target", F.col("first_at").alias("before"))
        newest = cut_lineage(found.join(before, ["commit_id", "restored_table", "target"], "left").where(
            "before is null or first_at < before").select(*restore, "target", "first_at"))
        known = cut_lineage(known.unionByName(newest).groupBy(*restore, "target").agg(F.min("first_at").alias("first_at")))
    return known.select("commit_id", "restored_table", F.col("target").alias("affected_table"), "first_at")


def restore_reverted(spark: SparkSession, plan: DataFrame) -> list[T.ManifestRow]:
    """Carry out a restore plan: every backup is resolved before any original
    is replaced; backups are kept."""
    manifest = plan.select(
        "catalog", "schema", "original_table", "backup_table",
        F.lit("").alias("timestamp"), F.col("reverted_commit_id").alias("commit_id"),
        F.lit(None).cast("int").alias("stmt_no"),
    )
    return T.restore_tables(spark, manifest)
