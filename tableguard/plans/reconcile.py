"""Acting on drift: audit extra tables for review and, where a repository
allows it, create the declared tables its namespace lacks.

The drift itself is found by DataFrame jobs over every repository at once
(`tableguard.operators.inventory.drift_report`). Only the catalog changes run
on the driver, one `CREATE TABLE` per missing table, because catalog DDL is
issued from there. The statements arrive one after the other, and their
outcomes are audited and written down in batches, so neither list is held whole.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tableguard.operators import inventory as I
from tableguard.operators.audit import RECONCILIATION, append_audit
from tableguard.session import cut_lineage, quote_ident, work_dir

CREATE_PREFIX = "CREATE TABLE "
RESULT_SCHEMA = "repo_id BIGINT, table_name STRING, statement STRING, created_status STRING"
BATCH = 1000


def qualified_create(statement: str, database: str) -> str:
    """The declared `CREATE TABLE name (...)` placed in `database`."""
    return f"{CREATE_PREFIX}{quote_ident(database)}.{statement[len(CREATE_PREFIX):]}"


def _create(spark: SparkSession, missing: Row) -> str:
    """Create a missing table. A failure must not stop the others, so it is only returned."""
    if missing.statement is None:
        return "FAILED"
    try:
        spark.sql(qualified_create(missing.statement, missing.database))
    except Exception:
        return "FAILED"
    return "SUCCESS"


def reconcile(
    spark: SparkSession,
    repositories: DataFrame,
    declared: DataFrame,
    live: DataFrame,
    audit_table: str,
    auto_fix: bool | None = None,
) -> DataFrame:
    """Report drift, audit it, and create missing tables where allowed.

    Every unprotected extra table gets an audit row `DRIFT_EXTRA_TABLE` /
    `REVIEW_REQUIRED`; nothing is dropped. Missing tables are created in the
    repository's namespace when its `auto_fix` is set (`auto_fix=True` or
    `False` overrides that for every repository), each creation audited
    `AUTO_CREATE` with `SUCCESS` or `FAILED`; a failure does not stop the
    others. Missing tables that are not created are reported, not audited.

    Returns `(repo_id, table_name, drift, statement, action, status)`.
    """
    report = cut_lineage(I.drift_report(repositories, declared, live))
    scopes = I.repository_scopes(repositories).select("repo_id", "database", F.col("auto_fix").alias("_fix"))
    missing = report.where(F.col("drift") == "MISSING").join(scopes, "repo_id")
    allowed = F.coalesce(F.col("_fix"), F.lit(False)) if auto_fix is None else F.lit(bool(auto_fix))
    todo = missing.where(allowed).select("repo_id", "table_name", "database", "statement")

    extras = report.where(F.col("drift") == "EXTRA").select(
        F.lit(RECONCILIATION).alias("commit_id"), "statement", "action", "status"
    )
    append_audit(spark, extras, audit_table)
    outcomes = work_dir(spark, "created")
    spark.createDataFrame([], RESULT_SCHEMA).write.parquet(outcomes)
    for rows in batched(todo.toLocalIterator(), BATCH):
        done = spark.createDataFrame([(r.repo_id, r.table_name, r.statement, _create(spark, r)) for r in rows], RESULT_SCHEMA)
        done.write.mode("append").parquet(outcomes)
        append_audit(spark, done.select(
            F.lit(RECONCILIATION).alias("commit_id"), "statement", F.lit(I.CREATE_ACTION).alias("action"),
            F.col("created_status").alias("status")), audit_table)
    created = spark.read.schema(RESULT_SCHEMA).parquet(outcomes).drop("statement")

    outcome = report.join(created, ["repo_id", "table_name"], "left")
    return outcome.select(
        "repo_id", "table_name", "drift", "statement",
        F.when(F.col("created_status").isNotNull(), F.lit(I.CREATE_ACTION))
        .when(F.col("drift") == "MISSING", F.lit(None).cast("string"))
        .otherwise(F.col("action")).alias("action"),
        F.coalesce("created_status", F.when(F.col("drift") == "EXTRA", F.col("status"))).alias("status"),
    )
