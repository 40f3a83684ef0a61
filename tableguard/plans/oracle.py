"""Reference SQL (DuckDB dialect) by job name.

Each statement says what the job of that name returns, over the history
tables registered as views under their own names. The tests compare every
job listed here with its statement.
"""

from tableguard.operators import inventory_sql as IQ
from tableguard.operators import journal_sql as JQ
from tableguard.operators import operations_sql as OQ
from tableguard.operators import recovery_sql as RQ
from tableguard.operators import scripts_sql as SQ
from tableguard.plans import change_sets_sql as CQ

ORACLE_SQL: dict[str, str] = {
    "split_statements": SQ.SPLIT_STATEMENTS_SQL,
    "extract_ddl": SQ.EXTRACT_DDL_SQL,
    "classify_ddl": SQ.CLASSIFY_DDL_SQL,
    "summarize_scripts": SQ.SUMMARIZE_SCRIPTS_SQL,
    "plan_backups": SQ.PLAN_BACKUPS_SQL,
    "invert_ddl": SQ.INVERT_DDL_SQL,
    "assemble_rollback": SQ.ASSEMBLE_ROLLBACK_SQL,
    "ambiguity_report": SQ.AMBIGUITY_REPORT_SQL,
    "statement_fingerprints": SQ.STATEMENT_FINGERPRINTS_SQL,
    "pre_snapshot_changes": SQ.PRE_SNAPSHOT_CHANGES_SQL,
    "detect_changes": SQ.DETECT_CHANGES_SQL,
    "classify_changes": SQ.CLASSIFY_CHANGES_SQL,
    "top_risky_tables": SQ.TOP_RISKY_TABLES_SQL,
    "table_change_history": SQ.TABLE_CHANGE_HISTORY_SQL,
    "ddl_activity_by_month": SQ.DDL_ACTIVITY_BY_MONTH_SQL,
    "verdict_disagreement": SQ.VERDICT_DISAGREEMENT_SQL,
    "model_agreement": SQ.MODEL_AGREEMENT_SQL,
    "latest_declarations": IQ.LATEST_DECLARATIONS_SQL,
    "latest_listing": IQ.LATEST_LISTING_SQL,
    "missing_tables": IQ.MISSING_TABLES_SQL,
    "extra_tables": IQ.EXTRA_TABLES_SQL,
    "reconcile_schema": IQ.RECONCILE_SCHEMA_SQL,
    "drift_history": IQ.DRIFT_HISTORY_SQL,
    "table_lifecycle": IQ.TABLE_LIFECYCLE_SQL,
    "validate_declarations": IQ.VALIDATE_DECLARATIONS_SQL,
    "restore_plan": IQ.RESTORE_PLAN_SQL,
    "backup_inventory": IQ.BACKUP_INVENTORY_SQL,
    "backup_retention_candidates": IQ.BACKUP_RETENTION_CANDIDATES_SQL,
    "parse_backup_names": IQ.PARSE_BACKUP_NAMES_SQL,
    "orphan_backups": IQ.ORPHAN_BACKUPS_SQL,
    "missing_backup_tables": IQ.MISSING_BACKUP_TABLES_SQL,
    "run_outcomes": IQ.RUN_OUTCOMES_SQL,
    "partial_executions": IQ.PARTIAL_EXECUTIONS_SQL,
    "unprotected_risky_changes": IQ.UNPROTECTED_RISKY_CHANGES_SQL,
    "failure_rate_by_month": IQ.FAILURE_RATE_BY_MONTH_SQL,
    "audit_coverage": IQ.AUDIT_COVERAGE_SQL,
    "flag_reverts": IQ.FLAG_REVERTS_SQL,
    "commit_depth": IQ.COMMIT_DEPTH_SQL,
    "approval_timeouts": IQ.APPROVAL_TIMEOUTS_SQL,
    "approval_gate": CQ.APPROVAL_GATE_SQL,
    "route_changes": CQ.ROUTE_CHANGES_SQL,
    "revert_pairs": CQ.REVERT_PAIRS_SQL,
    "restore_drills": OQ.RESTORE_DRILLS_SQL,
    "backup_storage_by_repo": OQ.BACKUP_STORAGE_BY_REPO_SQL,
    "approval_load_by_week": OQ.APPROVAL_LOAD_BY_WEEK_SQL,
    "point_in_time_recovery": RQ.POINT_IN_TIME_RECOVERY_SQL,
    "thin_backups": RQ.THIN_BACKUPS_SQL,
    "unapproved_executions": RQ.UNAPPROVED_EXECUTIONS_SQL,
    "out_of_order_runs": RQ.OUT_OF_ORDER_RUNS_SQL,
    "broken_views": RQ.BROKEN_VIEWS_SQL,
    "repeated_inserts": JQ.REPEATED_INSERTS_SQL,
    "column_drift": JQ.COLUMN_DRIFT_SQL,
}
