"""Carrying out what a push decides: run its scripts and reconcile, or restore what it reverts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.operators.scripts import distinct_files
from tableguard.plans.migrate import AmbiguousScriptError, MigrationError, apply_migration
from tableguard.plans.reconcile import reconcile
from tableguard.plans.restore import restore_reverted, revert_restore_plan
from tableguard.session import unique_name
from tableguard.sources.catalog import list_tables

RESULT_SCHEMA = "script_id BIGINT, route STRING, outcome STRING"


def carry_out(
    spark: SparkSession, commit_id: str, routes: DataFrame, files: DataFrame, commits: DataFrame, manifest: DataFrame,
    repositories: DataFrame, declared: DataFrame, database: str,
) -> DataFrame:
    """Act on the push of `commit_id` in `database`; return what became of each of its scripts.

    `routes` holds `(script_id, commit_id, route)`. Scripts to EXECUTE run in
    the order of their ids until one fails. When all have succeeded, the
    repository's declared tables are reconciled with what `database` holds now.
    With scripts to RESTORE, the commit is a revert: every table that the
    reverted commit backed up gets its earliest backup back. Rejected and
    waiting scripts are left alone. Outcomes are SUCCESS, FAILED, NOT_RUN,
    RESTORED and NONE.
    """
    push = routes.where(F.col("commit_id") == commit_id).select("script_id", "route").join(
        distinct_files(files.select("script_id", "repo_id", "text")), "script_id")
    scripts = push.orderBy("script_id").collect()  # the scripts of one commit
    outcomes = {r.script_id: "NONE" for r in scripts}
    audit = f"{database}.ddl_audit_log"

    todo = [r for r in scripts if r.route == "EXECUTE"]
    failed = False
    for script in todo:
        outcomes[script.script_id] = "NOT_RUN"
        if not failed:
            try:
                apply_migration(spark, script.text or "", commit_id, database=database, audit_table=audit)
                outcomes[script.script_id] = "SUCCESS"
            except (MigrationError, AmbiguousScriptError):  # audited where it happened
                outcomes[script.script_id], failed = "FAILED", True
    if todo and not failed:
        own = repositories.where(F.col("repo_id") == todo[0].repo_id).withColumns(
            {"catalog": F.lit(spark.catalog.currentCatalog()), "namespace": F.lit(database)})
        listing = list_tables(spark, database, f"{database}.{unique_name('listing')}")
        reconcile(spark, own, declared, listing, audit)

    if any(r.route == "RESTORE" for r in scripts):
        restore_reverted(spark, revert_restore_plan(commits.where(F.col("commit_id") == commit_id), manifest))
        outcomes |= {r.script_id: "RESTORED" for r in scripts if r.route == "RESTORE"}
    return spark.createDataFrame([(r.script_id, r.route, outcomes[r.script_id]) for r in scripts], RESULT_SCHEMA)
