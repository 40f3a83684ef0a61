"""Executing a migration script against the catalog, safely and in order.

Statement analysis (splitting, ambiguity, which table needs a snapshot and
before which statement) is the same set of Spark expressions the corpus jobs
use; only the serial execution of the statements runs on the driver, because
their order is part of their meaning.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions import patterns as P
from tableguard.operators import audit as AU
from tableguard.operators import scripts as S
from tableguard.operators import tables as T


# One column, or a list with or without parentheses.
DROP_COLUMNS = (
    r"(?i)^ALTER\s+TABLE\s+(?P<table>[^\s;(]+)\s+DROP\s+COLUMNS?\s*\b(?P<lenient>\s*IF\s+EXISTS\b)?"
    r"\s*(?P<names>\([^;)]*\)|[^;()]+?)\s*;?$"
)


class AmbiguousScriptError(ValueError):
    """The script has statements whose boundaries cannot be trusted; nothing ran."""


class MigrationError(RuntimeError):
    """A statement failed; earlier statements stay applied and are audited."""

    def __init__(self, stmt_no: int, statement: str, cause: Exception):
        super().__init__(f"statement {stmt_no} failed: {cause}")
        self.stmt_no = stmt_no
        self.statement = statement
        self.cause = cause


@dataclass
class StatementResult:
    stmt_no: int
    statement: str
    status: str


def execution_plan(files: DataFrame) -> DataFrame:
    """Per statement of every distinct script: the table snapshotted right
    before it (its first risky statement), and why execution would refuse it."""
    stmts = S.split_statements(files)
    snaps = S.plan_backups(stmts).select(
        "script_id", "stmt_no", F.col("table_name").alias("snapshot_before"), F.lit(True).alias("_snap")
    )
    refused_script = stmts.groupBy("script_id").agg(F.bool_or("ambiguous").alias("_script_ambiguous"))
    df = stmts.join(snaps, ["script_id", "stmt_no"], "left").join(refused_script, "script_id")
    refusal = (
        F.when(F.col("_script_ambiguous"), F.lit("ambiguous_script"))
        .when(F.col("_snap") & F.col("snapshot_before").isNull(), F.lit("unreadable_table"))
    )
    return df.select(
        "script_id", "stmt_no", "statement",
        S.is_risky(F.col("statement")).alias("risky"),
        "snapshot_before", refusal.alias("refusal"),
    )


def analyse_script(spark: SparkSession, text: str) -> list[dict]:
    """Statements of one script with ambiguity, risk and snapshot table."""
    df = spark.createDataFrame([(0, text)], "script_id BIGINT, text STRING")
    stmts = S.file_statements(df, keep=())
    rows = stmts.select(
        "stmt_no", "statement", "ambiguous",
        S.is_risky(F.col("statement")).alias("risky"),
        S.risky_table_of(F.col("statement")).alias("table_name"),
        F.upper(F.regexp_extract("statement", P.DDL_TYPE, 1)).alias("ddl_type"),
    ).orderBy("stmt_no").collect()
    return [r.asDict() for r in rows]


def _sql_text(statement: str) -> str:
    return re.sub(r";\s*$", "", statement)


def _run(spark: SparkSession, statement: str) -> None:
    """Run one statement; column renames and drops of Parquet tables, which
    the session catalog cannot do in place, go through a staged rewrite."""
    m = re.match(P.RENAME_COLUMN.replace("(?i)", ""), statement, re.IGNORECASE)
    if m:
        T.rename_column(spark, m.group(1).replace("`", ""), m.group(2).replace("`", ""),
                        m.group(3).replace("`", ""), None, dt.datetime.now(dt.timezone.utc), snapshot=False)
        return
    m = re.match(DROP_COLUMNS, statement)
    if m:
        names = [n.strip().replace("`", "") for n in m["names"].strip("() ").split(",")]
        T.drop_column(spark, m["table"].replace("`", ""), names, None, dt.datetime.now(dt.timezone.utc),
                      snapshot=False, if_exists=bool(m["lenient"]))
        return
    spark.sql(_sql_text(statement))


def apply_migration(
    spark: SparkSession,
    text: str,
    commit_id: str,
    database: str | None = None,
    audit_table: str | None = None,
    clock: Callable[[], dt.datetime] | None = None,
) -> list[StatementResult]:
    """Run every statement of `text` in order, DML included.

    Each table is snapshotted once, right before its first risky statement
    (none when `IF EXISTS` or `OR REPLACE` names an absent table). Every
    attempt is audited; the first failure is audited and raised, and later
    statements do not run. An ambiguous script is refused before anything
    runs. `database` becomes the current database for the script.
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    stmts = analyse_script(spark, text)
    bad = [s["stmt_no"] for s in stmts if s["ambiguous"]]
    if bad:
        raise AmbiguousScriptError(f"ambiguous statements {bad}; split them before running")
    first_risky: dict[str | None, int] = {}
    for s in stmts:
        if s["risky"]:
            first_risky.setdefault(s["table_name"], s["stmt_no"])
    previous_db = spark.catalog.currentDatabase()
    if database:
        spark.catalog.setCurrentDatabase(database)
    audit_table = audit_table or f"{spark.catalog.currentDatabase()}.ddl_audit_log"
    results: list[StatementResult] = []
    try:
        for s in stmts:
            no, stmt, table = s["stmt_no"], s["statement"], s["table_name"]
            try:
                if s["risky"] and first_risky.get(table) == no:
                    if table is None:
                        raise ValueError("risky statement without a readable table name")
                    name = table.replace("`", "")
                    lenient = re.search(r"(?i)\bIF\s+EXISTS\b|^CREATE\s+OR\s+REPLACE\b", stmt)
                    if spark.catalog.tableExists(name) or not lenient:
                        T.snapshot_table(spark, name, commit_id, clock(), stmt_no=no)
                _run(spark, stmt)
            except Exception as exc:
                _audit(spark, audit_table, commit_id, stmt, "FAILED")
                results.append(StatementResult(no, stmt, "FAILED"))
                raise MigrationError(no, stmt, exc) from exc
            _audit(spark, audit_table, commit_id, stmt, "SUCCESS")
            results.append(StatementResult(no, stmt, "SUCCESS"))
    finally:
        spark.catalog.setCurrentDatabase(previous_db)
    return results


def _audit(spark: SparkSession, table: str, commit_id: str, statement: str, status: str) -> None:
    rec = spark.createDataFrame(
        [(commit_id, statement, "EXECUTE", status)], "commit_id STRING, statement STRING, action STRING, status STRING"
    )
    AU.append_audit(spark, rec, table)
