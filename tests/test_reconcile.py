"""Reconciliation that acts: extra tables audited for review, missing tables
created where auto-fix allows, failures audited without stopping the rest."""

from __future__ import annotations

import datetime as dt

from tableguard.plans.reconcile import reconcile
from tableguard.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def inputs(spark, db_fix, db_manual):
    # Made-up repositories, declarations and catalog listings for the test.
    repos = spark.createDataFrame(
        [(1, "fix", "spark_catalog", db_fix, "main", True, T0),
         (2, "manual", "spark_catalog", db_manual, "main", False, T0)],
        SCHEMAS["repositories"],
    )
    cols = [("id", "INT"), ("name", "STRING")]
    declared = spark.createDataFrame(
        [(1, 1, "orders", None, cols), (1, 2, "customers", db_fix, cols),
         (1, 3, "broken", None, [("id", "NOT_A_TYPE")]), (1, 4, "present", None, cols),
         (2, 1, "invoices", None, cols), (2, 2, "present", None, cols)],
        SCHEMAS["declared_tables"],
    )
    live = spark.createDataFrame(
        [(10, T0, "spark_catalog", db_fix, "present", False), (10, T0, "spark_catalog", db_fix, "stray", False),
         (10, T0, "spark_catalog", db_fix, "ddl_audit_log", False),
         (20, T0, "spark_catalog", db_manual, "present", False), (20, T0, "spark_catalog", db_manual, "old_tmp", True)],
        SCHEMAS["live_tables"],
    )
    return repos, declared, live


def test_reconcile_creates_audits_and_continues(spark, scratch_db):
    other = scratch_db + "_m"
    spark.sql(f"CREATE DATABASE {other}")
    repos, declared, live = inputs(spark, scratch_db, other)
    audit = f"{scratch_db}.ddl_audit_log"
    out = {(r.repo_id, r.table_name): (r.drift, r.action, r.status)
           for r in reconcile(spark, repos, declared, live, audit).collect()}
    assert out[(1, "orders")] == ("MISSING", "AUTO_CREATE", "SUCCESS")
    assert out[(1, "customers")] == ("MISSING", "AUTO_CREATE", "SUCCESS")
    assert out[(1, "broken")] == ("MISSING", "AUTO_CREATE", "FAILED")
    assert out[(1, "stray")] == ("EXTRA", "DRIFT_EXTRA_TABLE", "REVIEW_REQUIRED")
    assert out[(2, "invoices")] == ("MISSING", None, None)
    assert (1, "ddl_audit_log") not in out and (2, "old_tmp") not in out
    assert spark.catalog.tableExists(f"{scratch_db}.orders")
    assert [f.name for f in spark.table(f"{scratch_db}.orders").schema] == ["id", "name"]
    assert not spark.catalog.tableExists(f"{other}.invoices")
    rows = sorted((r.action, r.status, r.commit_id) for r in spark.table(audit).collect())
    assert rows == sorted([
        ("AUTO_CREATE", "SUCCESS", "reconciliation"), ("AUTO_CREATE", "SUCCESS", "reconciliation"),
        ("AUTO_CREATE", "FAILED", "reconciliation"), ("DRIFT_EXTRA_TABLE", "REVIEW_REQUIRED", "reconciliation"),
    ])


def test_reconcile_without_auto_fix_only_audits_extras(spark, scratch_db):
    other = scratch_db + "_m"
    spark.sql(f"CREATE DATABASE {other}")
    repos, declared, live = inputs(spark, scratch_db, other)
    audit = f"{scratch_db}.ddl_audit_log"
    out = reconcile(spark, repos, declared, live, audit, auto_fix=False).collect()
    assert {r.status for r in out if r.drift == "MISSING"} == {None}
    assert not spark.catalog.tableExists(f"{scratch_db}.orders")
    assert {r.action for r in spark.table(audit).collect()} == {"DRIFT_EXTRA_TABLE"}
