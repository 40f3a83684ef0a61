"""Bringing tables back to a moment, and the backups that takes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.functions import patterns as P
from tableguard.functions.text import parse_stamp
from tableguard.operators.audit import clean_audit
from tableguard.operators.chains import on_chains
from tableguard.operators.ordering import row_numbers, running_last
from tableguard.operators.scripts import changed_table_of, extracted


def named_table(statement: Column) -> Column:
    """Lower-cased table that a table DDL or a data change names; NULL for other statements."""
    return F.coalesce(changed_table_of(statement), F.lower(extracted(statement, P.WRITTEN_TABLE)))


def point_in_time_recovery(manifest: DataFrame, audit: DataFrame, commits: DataFrame, as_of: dt.datetime) -> DataFrame:
    """How to bring every backed-up table back to `as_of`, a UTC time.

    Step 0 restores the table's latest backup by then. The steps after it run
    the successful statements again that named the table from the backup on.
    Steps are numbered in slices, so a busy table isn't one task.
    """
    moment = F.to_timestamp(F.lit(as_of.strftime("%Y-%m-%dT%H:%M:%S.%fZ")))
    repo = commits.select("commit_id", "repo_id").dropDuplicates(["commit_id"])
    taken = manifest.join(repo, "commit_id").select(
        "repo_id", F.lower("original_table").alias("table_name"), parse_stamp("timestamp").alias("at"), "backup_table")
    backups = taken.where(F.col("at") <= moment).groupBy("repo_id", "table_name").agg(F.max(F.struct("at", "backup_table")).alias("b")).select(
        "repo_id", "table_name", "b.*")
    log = clean_audit(audit).where((F.col("action") == "EXECUTE") & (F.col("status") == "SUCCESS") & (F.col("event_ts") <= moment))
    changes = log.withColumn("table_name", named_table(F.col("statement"))).where("table_name is not null").join(repo, "commit_id")
    later = changes.join(backups, ["repo_id", "table_name"]).where("event_ts >= at").select(
        "repo_id", "table_name", "event_ts", "commit_id", "statement")
    steps = row_numbers(later, ["repo_id", "table_name"], ["event_ts", "commit_id", "statement"], "step").select(
        "repo_id", "table_name", F.col("step").cast("int").alias("step"), F.col("event_ts").alias("at"),
        F.lit(None).cast("string").alias("backup_table"), "statement")
    return backups.select(
        "repo_id", "table_name", F.lit(0).alias("step"), "at", "backup_table", F.lit(None).cast("string").alias("statement")
    ).unionByName(steps)


def thin_backups(manifest: DataFrame, max_replay_days: int = 30) -> DataFrame:
    """Which backups to keep so that the fewest recover every moment that all do.

    A backup recovers the time from its own on for `max_replay_days`. Behind a
    kept backup, the latest one within that time is kept next, or the first
    one after a gap. So each backup points to its successor, and those on the
    way from a table's first backup stay.
    """
    table = ["catalog", "schema", "original_table"]
    backups = manifest.groupBy("catalog", *[F.lower(c).alias(c) for c in ("schema", "original_table", "backup_table")]).agg(
        F.min(parse_stamp("timestamp")).alias("backup_time")).where("backup_time is not null")
    # Of backups taken at one time, one can stay.
    moments = row_numbers(
        backups.groupBy(*table, "backup_time").agg(F.max("backup_table").alias("backup_table")), table, ["backup_time"], "n")
    until = F.timestamp_micros(F.unix_micros("backup_time") + max_replay_days * 86_400_000_000)
    none = F.lit(None).cast("long")
    seen = running_last(
        moments.select(*table, F.col("backup_time").alias("t"), F.lit(0).alias("asks"), "n", none.alias("of")).unionByName(
            moments.select(*table, until.alias("t"), F.lit(1).alias("asks"), none.alias("n"), F.col("n").alias("of"))),
        table, ["t", "asks"], "n", "last").where("asks = 1")
    sizes = moments.groupBy(*table).agg(F.max("n").alias("size"))
    successor = F.greatest("last", F.col("of") + 1)
    node = lambda n: F.struct(*table, n.alias("n"))
    links = seen.join(sizes, table).select(node(F.col("of")).alias("node"), F.when(successor <= F.col("size"), node(successor)).alias("ptr"))
    kept = on_chains(links, moments.where("n = 1").select(node(F.col("n")).alias("node"))).select("node.*")
    names = moments.join(kept, [*table, "n"]).select(*table, "backup_table", F.lit(True).alias("keep"))
    return backups.join(names, [*table, "backup_table"], "left").select(
        *table, "backup_table", "backup_time", F.coalesce("keep", F.lit(False)).alias("keep"))
