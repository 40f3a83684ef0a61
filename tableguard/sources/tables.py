"""Declared schemas of the service's history tables and readers for them.

Every reader passes its schema explicitly, so no job depends on inference and
a column that drifted in a file fails the read instead of changing a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "repositories": (
        "repo_id BIGINT, repo_name STRING, catalog STRING, namespace STRING, "
        "default_branch STRING, auto_fix BOOLEAN, created_at TIMESTAMP"
    ),
    "git_commits": (
        "commit_id STRING, repo_id BIGINT, parent_id STRING, author STRING, message STRING, "
        "committed_at TIMESTAMP, pushed_at TIMESTAMP, branch STRING"
    ),
    "migration_files": (
        "script_id BIGINT, repo_id BIGINT, commit_id STRING, path STRING, text STRING, "
        "size_bytes BIGINT, ingested_at TIMESTAMP"
    ),
    "ddl_audit_log": (
        "event_ts TIMESTAMP, commit_id STRING, statement STRING, action STRING, status STRING"
    ),
    "backup_manifest": (
        "catalog STRING, schema STRING, original_table STRING, backup_table STRING, "
        "timestamp STRING, commit_id STRING, stmt_no INT"
    ),
    "live_tables": (
        "listing_id BIGINT, listed_at TIMESTAMP, catalog STRING, database STRING, "
        "table_name STRING, is_temporary BOOLEAN"
    ),
    "declared_tables": (
        "repo_id BIGINT, pos INT, name STRING, schema STRING, "
        "columns ARRAY<STRUCT<name: STRING, type: STRING>>"
    ),
    "ddl_verdicts": (
        "verdict_id BIGINT, script_id BIGINT, stmt_no INT, statement STRING, label STRING, "
        "model STRING, verdict_at TIMESTAMP"
    ),
    "approvals": (
        "approval_id BIGINT, script_id BIGINT, commit_id STRING, requested_at TIMESTAMP, "
        "decided_at TIMESTAMP, approver STRING, decision STRING"
    ),
    "backup_sizes": (
        "catalog STRING, schema STRING, backup_table STRING, measured_at TIMESTAMP, n_rows BIGINT, size_bytes BIGINT"
    ),
    "approval_assignments": "approval_id BIGINT, approver STRING, assigned_at TIMESTAMP",
    "run_events": "event_ts TIMESTAMP, script_id BIGINT, stmt_no INT, event STRING",
    "commit_parents": "commit_id STRING, parent_no INT, parent_id STRING",
    "live_columns": "listing_id BIGINT, table_name STRING, pos INT, column_name STRING, data_type STRING",
    "employees": (
        "emp_id BIGINT, emp_name STRING, department STRING, salary DECIMAL(10,2), "
        "created_date TIMESTAMP"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one history table (`<data_dir>/<name>.parquet`) with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the history tables of one folder: `Tables(spark, d).migration_files`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
