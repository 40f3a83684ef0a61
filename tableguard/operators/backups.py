"""Backup manifest analysis: which copy restores what, what can go, what is lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.functions.patterns import BACKUP_MARK, BACKUP_NAME
from tableguard.functions.text import parse_stamp, utc_month
from tableguard.operators.inventory import latest_listing, listed_tables
from tableguard.operators.ordering import row_numbers

MANIFEST_COLUMNS = ["catalog", "schema", "original_table", "backup_table", "timestamp", "commit_id", "stmt_no"]


def distinct_manifest(manifest: DataFrame) -> DataFrame:
    """Manifest rows with duplicates counted once."""
    return manifest.select(*MANIFEST_COLUMNS).distinct()


def restore_plan(manifest: DataFrame) -> DataFrame:
    """Per commit and lower-cased table, the earliest backup (then smallest name)."""
    best = distinct_manifest(manifest).groupBy("commit_id", F.lower("original_table").alias("original_table")).agg(
        F.min(F.struct("timestamp", "backup_table", "catalog", "schema", "stmt_no")).alias("b")
    )
    return best.select(
        "commit_id", "original_table", "b.catalog", "b.schema", "b.backup_table", "b.timestamp", "b.stmt_no"
    )


def backup_inventory(manifest: DataFrame) -> DataFrame:
    """Per table: backups, commits, first and last backup time."""
    m = distinct_manifest(manifest)
    return m.groupBy(
        "catalog", F.lower("schema").alias("schema"), F.lower("original_table").alias("original_table")
    ).agg(
        F.countDistinct(F.lower("backup_table")).alias("n_backups"),
        F.countDistinct("commit_id").alias("n_commits"),
        F.min(parse_stamp("timestamp")).alias("first_backup"),
        F.max(parse_stamp("timestamp")).alias("last_backup"),
    )


def backup_retention_candidates(
    manifest: DataFrame,
    as_of: dt.datetime,
    keep: int = 3,
    min_age_days: int = 30,
) -> DataFrame:
    """Backups older than `min_age_days` at `as_of` and not among the `keep`
    newest of their table. `as_of` is a UTC time."""
    m = distinct_manifest(manifest)
    backups = m.groupBy(
        "catalog", F.lower("schema").alias("schema"), F.lower("backup_table").alias("backup_table")
    ).agg(
        F.min(F.struct(parse_stamp("timestamp").alias("t"), F.lower("original_table").alias("o"))).alias("m")
    ).select("catalog", "schema", "backup_table", F.col("m.o").alias("original_table"), F.col("m.t").alias("backup_time"))
    as_of_ts = F.to_timestamp(F.lit(as_of.strftime("%Y-%m-%dT%H:%M:%SZ")))
    age_seconds = F.unix_seconds(as_of_ts) - F.unix_seconds("backup_time")
    return (
        row_numbers(backups, ["catalog", "schema", "original_table"], [F.desc("backup_time"), F.desc("backup_table")], "_rank")
        .where((F.col("_rank") > keep) & (age_seconds > min_age_days * 86400))
        .select(
            "catalog", "schema", "original_table", "backup_table", "backup_time",
            F.floor(age_seconds / 86400).cast("int").alias("age_days"),
        )
    )


def parse_backup_names(live: DataFrame) -> DataFrame:
    """Split listed backup names into original table and backup time."""
    names = live.where(~F.col("is_temporary") & F.col("table_name").contains(BACKUP_MARK)).select(
        "table_name"
    ).distinct()
    stamp = parse_stamp(F.regexp_extract("table_name", BACKUP_NAME, 2))
    ok = F.col("table_name").rlike(BACKUP_NAME) & stamp.isNotNull()
    return names.select(
        "table_name",
        F.when(ok, F.regexp_extract("table_name", BACKUP_NAME, 1)).alias("original"),
        F.when(ok, stamp).alias("backup_time"),
        ok.alias("well_formed"),
    )


def orphan_backups(live: DataFrame, manifest: DataFrame) -> DataFrame:
    """Backup tables in the latest listing that no manifest row records."""
    candidates = latest_listing(live).where(F.col("table_name").contains(BACKUP_MARK))
    recorded = manifest.select(
        "catalog", F.lower("schema").alias("database"), F.lower("backup_table").alias("table_name")
    ).distinct()
    return candidates.join(recorded, ["catalog", "database", "table_name"], "left_anti").select(
        "catalog", "database", "table_name"
    ).distinct()


def missing_backup_tables(manifest: DataFrame, live: DataFrame) -> DataFrame:
    """Recorded backups absent from a later listing of their namespace."""
    m = distinct_manifest(manifest).withColumn("_db", F.lower("schema")).withColumn(
        "_t", parse_stamp("timestamp")
    )
    latest = latest_listing(live)
    heads = latest.select("catalog", F.col("database").alias("_db"), "listing_id", "listed_at").distinct()
    checked = m.join(heads, ["catalog", "_db"]).where(F.col("listed_at") > F.col("_t"))
    present = latest.select(
        "listing_id", F.col("table_name").alias("_bt")
    )
    return checked.withColumn("_bt", F.lower("backup_table")).join(
        present, ["listing_id", "_bt"], "left_anti"
    ).select("catalog", "schema", "original_table", "backup_table", "commit_id", "stmt_no")


def listed_backup_tables(live: DataFrame) -> DataFrame:
    """Every non-temporary listed name that looks like a backup copy."""
    return listed_tables(live).where(F.col("table_name").contains(BACKUP_MARK))


def restore_drills(manifest: DataFrame, live: DataFrame) -> DataFrame:
    """Per commit, whether all its backups are still listed.

    Only a listing taken after a backup can tell; `passed` is NULL when some
    backups have none and no other is missing.
    """
    place = ["catalog", "database", "backup_table"]
    backups = manifest.groupBy(
        "commit_id", "catalog", F.lower("schema").alias("database"), F.lower("backup_table").alias("backup_table")
    ).agg(F.min(parse_stamp("timestamp")).alias("taken_at"))
    latest = latest_listing(live)
    heads = latest.select("catalog", "database", "listed_at").distinct()
    listed = latest.select("catalog", "database", F.lower("table_name").alias("backup_table"), F.lit(True).alias("_listed")).distinct()
    checked = F.coalesce(F.col("listed_at") > F.col("taken_at"), F.lit(False))
    per_commit = backups.join(heads, ["catalog", "database"], "left").join(listed, place, "left").groupBy("commit_id").agg(
        F.count(F.lit(1)).alias("n_backups"), F.count(F.when(checked, 1)).alias("n_checked"),
        F.count(F.when(checked & F.col("_listed"), 1)).alias("n_restorable"),
    )
    return per_commit.withColumn("passed", F.when(F.col("n_restorable") < F.col("n_checked"), F.lit(False)).when(
        F.col("n_checked") == F.col("n_backups"), F.lit(True)))


def backup_storage_by_repo(manifest: DataFrame, commits: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per repository and month: backups taken, how many were measured, their rows and bytes.
    Each figure is a backup's latest known one."""
    place = ["catalog", "schema", "backup_table"]
    lowered = [F.col("catalog"), F.lower("schema").alias("schema"), F.lower("backup_table").alias("backup_table")]
    repo = commits.select("commit_id", "repo_id").dropDuplicates(["commit_id"])
    backups = manifest.join(repo, "commit_id", "left").groupBy("repo_id", *lowered).agg(
        F.min(parse_stamp("timestamp")).alias("taken_at")
    )
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("measured_at", c)))[c].alias(c)
    known = sizes.groupBy(*lowered).agg(latest("n_rows"), latest("size_bytes"))
    return backups.join(known, place, "left").groupBy("repo_id", utc_month("taken_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_backups"), F.count("n_rows").alias("n_measured"),
        F.sum("n_rows").alias("total_rows"), F.sum("size_bytes").alias("total_bytes"),
    )
