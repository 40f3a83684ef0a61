"""Runnable jobs: each reads the history tables of one folder and returns a DataFrame.

Every job takes `(spark, data_dir)`, where `data_dir` holds one Parquet file
per table (`migration_files.parquet`, `ddl_audit_log.parquet`, ...), and
returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.operators import approvals as A
from tableguard.operators import audit as AU
from tableguard.operators import backups as B
from tableguard.operators import branches as BR
from tableguard.operators import columns as COL
from tableguard.operators import commits as C
from tableguard.operators import history as H
from tableguard.operators import inventory as I
from tableguard.operators import journal as J
from tableguard.operators import recovery as R
from tableguard.operators import rehearsal as RH
from tableguard.operators import scripts as S
from tableguard.operators import similarity as SIM
from tableguard.operators import verdicts as V
from tableguard.operators import views as VW
from tableguard.plans import change_sets as CS
from tableguard.session import work_dir
from tableguard.sources.scripts import or_none, read_script_files
from tableguard.sources.tables import SCHEMAS, Tables

RECOVERY_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
RETENTION_AS_OF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def split_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.split_statements(Tables(spark, data_dir).migration_files)


def extract_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    ddl = S.extract_ddl(S.split_statements(Tables(spark, data_dir).migration_files))
    return ddl.select("script_id", "stmt_no", "statement", "ambiguous", "ddl_type")


def classify_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.classify_ddl(S.ddl_statements(t.migration_files, keep=()), t.ddl_verdicts).select(
        "script_id", "stmt_no", "ddl_type", "rule_class", "classification", "n_verdicts"
    )


def summarize_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.summarize_scripts(t.migration_files, t.ddl_verdicts).select(
        "script_id", "n_ddl", "is_drop", "needs_approval", "ambiguous"
    )


def plan_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.plan_backups(S.split_statements(Tables(spark, data_dir).migration_files)).select(
        "script_id", "table_name", "stmt_no"
    )


def invert_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.invert_ddl(S.ddl_statements(Tables(spark, data_dir).migration_files, keep=()))


def assemble_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.assemble_rollback(Tables(spark, data_dir).migration_files)


def ambiguity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    files = Tables(spark, data_dir).migration_files
    stmts = S.distinct_statements(files, keep=("repo_id",))
    return S.ambiguity_report(stmts).select("script_id", "stmt_no", "repo_id", "reason")


def statement_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.statement_fingerprints(S.split_statements(Tables(spark, data_dir).migration_files))


def pre_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pre_snapshot_changes(S.split_statements(Tables(spark, data_dir).migration_files))


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change set, a row per DDL statement, and the summary per script; return the summary.

    A folder without scripts holds no changes.
    """
    return _detect(spark, or_none(lambda: Tables(spark, data_dir).migration_files, SCHEMAS["migration_files"]))


def detect_script_changes(spark: SparkSession, path: str, commit_id: str | None = None) -> DataFrame:
    """The same for the `.sql` files of a commit's checkout under `path`."""
    return _detect(spark, read_script_files(spark, path, commit_id))


def _detect(spark: SparkSession, files: DataFrame) -> DataFrame:
    stmts, out = CS.statement_table(files), work_dir(spark, "detect")
    CS.publish(CS.change_set(stmts), f"{out}/change_set")
    return CS.publish(CS.detect_changes(files, stmts), f"{out}/summary")


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled change set and which scripts need approval; return the latter."""
    t, out = Tables(spark, data_dir), work_dir(spark, "classify")
    stmts = CS.statement_table(t.migration_files)
    CS.publish(CS.change_set(stmts, t.ddl_verdicts), f"{out}/change_set")
    return CS.publish(CS.classify_changes(t.migration_files, t.ddl_verdicts, stmts), f"{out}/needs_approval")


def generate_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return CS.publish(CS.generate_rollback(t.migration_files, t.backup_manifest), work_dir(spark, "rollback"))


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return CS.route_changes(t.migration_files, t.git_commits, t.ddl_verdicts, t.approvals).select("script_id", "route")


def approval_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.approval_gate(S.summarize_scripts(t.migration_files, t.ddl_verdicts), t.approvals)


def push_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled change set, and the run per script with its rollback text; return the latter."""
    t, out = Tables(spark, data_dir), work_dir(spark, "push")
    stmts = CS.statement_table(t.migration_files)
    CS.publish(CS.change_set(stmts, t.ddl_verdicts), f"{out}/change_set")
    return CS.publish(CS.push_run(t.migration_files, t.git_commits, t.ddl_verdicts, t.approvals, stmts), f"{out}/run")


def approval_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approval_latency(Tables(spark, data_dir).approvals)


def approval_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approval_timeouts(Tables(spark, data_dir).approvals)


def flag_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.flag_reverts(Tables(spark, data_dir).git_commits)


def revert_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.revert_pairs(Tables(spark, data_dir).git_commits)


def revert_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.revert_chains(Tables(spark, data_dir).git_commits)


def commit_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.commit_depth(Tables(spark, data_dir).git_commits)


def revert_rate_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.revert_rate_by_repo(Tables(spark, data_dir).git_commits)


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.run_outcomes(Tables(spark, data_dir).ddl_audit_log)


def partial_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return AU.partial_executions(t.ddl_audit_log, t.migration_files)


def failure_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return AU.failure_rate_by_month(t.ddl_audit_log, t.git_commits)


def unprotected_risky_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return AU.unprotected_risky_changes(t.ddl_audit_log, t.backup_manifest)


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return AU.audit_coverage(t.ddl_audit_log, t.migration_files)


def restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.restore_plan(Tables(spark, data_dir).backup_manifest)


def backup_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.backup_inventory(Tables(spark, data_dir).backup_manifest)


def backup_retention_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.backup_retention_candidates(Tables(spark, data_dir).backup_manifest, as_of=RETENTION_AS_OF)


def parse_backup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.parse_backup_names(Tables(spark, data_dir).live_tables)


def orphan_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.orphan_backups(t.live_tables, t.backup_manifest)


def missing_backup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.missing_backup_tables(t.backup_manifest, t.live_tables)


def latest_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return I.latest_declarations(t.repositories, t.declared_tables)


def latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.latest_listing(Tables(spark, data_dir).live_tables)


def missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return I.missing_tables(t.repositories, t.declared_tables, t.live_tables)


def extra_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return I.extra_tables(t.repositories, t.declared_tables, t.live_tables)


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return I.drift_history(t.repositories, t.declared_tables, t.live_tables)


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.table_lifecycle(Tables(spark, data_dir).live_tables)


def validate_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return CS.publish(I.validate_declarations(t.repositories, t.declared_tables), work_dir(spark, "declaration-problems"))


def verdict_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return V.verdict_disagreement(t.migration_files, t.ddl_verdicts)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return V.model_agreement(t.migration_files, t.ddl_verdicts)


def learned_reversibility(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return V.learned_reversibility(t.migration_files, t.ddl_verdicts)


def table_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return H.table_change_history(t.migration_files, t.git_commits)


def ddl_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return H.ddl_activity_by_month(t.migration_files, t.git_commits)


def top_risky_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return H.top_risky_tables(t.migration_files, t.ddl_verdicts)


def approx_distinct_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.approx_distinct_tables(Tables(spark, data_dir).migration_files)


def rename_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return H.rename_lineage(t.migration_files, t.git_commits)


def duplicate_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SIM.duplicate_scripts(Tables(spark, data_dir).migration_files)


def near_duplicate_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SIM.near_duplicate_scripts(Tables(spark, data_dir).migration_files)


def auto_rollback_on_revert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backups to restore for each revert commit (the plan; see `plans.restore`)."""
    from tableguard.plans.restore import revert_restore_plan

    t = Tables(spark, data_dir)
    return revert_restore_plan(t.git_commits, t.backup_manifest)


def reconcile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift report of every repository (nothing is created or dropped)."""
    t = Tables(spark, data_dir)
    return I.drift_report(t.repositories, t.declared_tables, t.live_tables)


def migration_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The execution plan of every script: statements in order, with the
    snapshot each one needs first and whether execution would refuse it."""
    from tableguard.plans.migrate import execution_plan

    return execution_plan(Tables(spark, data_dir).migration_files)


def employees_payroll(employees: DataFrame) -> DataFrame:
    """Rows and salary total per department as stored (NULL is its own group)."""
    return employees.groupBy("department").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("salary").cast("decimal(20,2)").alias("total_salary")
    )


def schema_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    from tableguard.operators.replay import schema_replay as replay

    t = Tables(spark, data_dir)
    return replay(t.migration_files, t.git_commits, t.repositories, t.declared_tables)


def restore_drills(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.restore_drills(t.backup_manifest, t.live_tables)


def backup_storage_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.backup_storage_by_repo(t.backup_manifest, t.git_commits, t.backup_sizes)


def approval_load_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.approval_load_by_week(t.approvals, t.approval_assignments)


def migration_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return AU.migration_status(t.migration_files, t.git_commits, t.ddl_audit_log)


def resume_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return AU.resume_failed_runs(t.ddl_audit_log, t.migration_files)


def failing_statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.failing_statement_shapes(Tables(spark, data_dir).ddl_audit_log)


def column_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return H.column_change_history(t.migration_files, t.git_commits)


def point_in_time_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.point_in_time_recovery(t.backup_manifest, t.ddl_audit_log, t.git_commits, RECOVERY_AS_OF)


def thin_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.thin_backups(Tables(spark, data_dir).backup_manifest)


def unapproved_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return AU.unapproved_executions(t.migration_files, t.ddl_verdicts, t.approvals, t.ddl_audit_log)


def out_of_order_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return AU.out_of_order_runs(t.ddl_audit_log, t.git_commits)


def broken_views(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return VW.broken_views(t.migration_files, t.git_commits)


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return BR.merge_conflicts(t.commit_parents, t.migration_files)


def rehearse_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return RH.rehearse_pending(t.repositories, t.migration_files, t.git_commits, t.ddl_audit_log, t.live_tables)


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return COL.column_drift(t.repositories, t.declared_tables, t.live_tables, t.live_columns)


def renamed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return COL.renamed_drift(t.repositories, t.declared_tables, t.live_tables, t.live_columns)


def repeated_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return J.repeated_inserts(t.run_events, t.migration_files)


def verdict_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write how reliable each voter proved; return the probability per statement."""
    t = Tables(spark, data_dir)
    statements, voters = V.verdict_consensus(t.migration_files, t.ddl_verdicts)
    CS.publish(voters, work_dir(spark, "voters"))
    return statements


def restore_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    from tableguard.plans.restore import restore_impact as impact

    t = Tables(spark, data_dir)
    return impact(t.git_commits, t.backup_manifest, t.ddl_audit_log)
