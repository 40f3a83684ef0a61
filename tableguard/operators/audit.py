"""The audit log: writing it, cleaning it and reading migration runs out of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.text import collapse_ws, strip, utc_month
from tableguard.operators import scripts as S
from tableguard.operators.approvals import approval_gate
from tableguard.operators.chains import greatest_ahead
from tableguard.operators.commits import distinct_commits, flag_reverts, parent_links, revert_chains
from tableguard.operators.ordering import row_numbers

AUDIT_COLUMNS = ["event_ts", "commit_id", "statement", "action", "status"]
AUDIT_SCHEMA = "event_ts TIMESTAMP, commit_id STRING, statement STRING, action STRING, status STRING"
RECONCILIATION = "reconciliation"


class AuditWriteError(RuntimeError):
    """Writing audit rows failed; the statements they describe are unaffected."""


def ensure_audit_table(spark: SparkSession, table: str) -> None:
    """Create the audit table on first use."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({AUDIT_SCHEMA}) USING parquet")


def append_audit(spark: SparkSession, records: DataFrame, table: str) -> None:
    """Append `(commit_id, statement, action, status)` records as data, stamped
    with the write time. Text is never spliced into SQL, so quotes and
    backslashes arrive byte for byte. Failures raise `AuditWriteError`."""
    try:
        ensure_audit_table(spark, table)
        rows = records.select(
            F.current_timestamp().alias("event_ts"),
            F.col("commit_id").cast("string"),
            F.col("statement").cast("string"),
            F.col("action").cast("string"),
            F.col("status").cast("string"),
        )
        rows.write.insertInto(table)
    except Exception as exc:  # the statement outcome must not be confused with this
        raise AuditWriteError(f"could not append to audit table {table}: {exc}") from exc


def clean_audit(audit: DataFrame) -> DataFrame:
    """Complete rows with status trimmed and upper-cased; exact copies once."""
    return (
        audit.where(F.col("commit_id").isNotNull() & F.col("statement").isNotNull() & F.col("status").isNotNull())
        .withColumn("status", F.upper(strip("status")))
        .select(*AUDIT_COLUMNS)
        .distinct()
    )


def executed(audit: DataFrame) -> DataFrame:
    """Clean EXECUTE rows of migration runs (reconciliation rows excluded)."""
    return clean_audit(audit).where((F.col("action") == "EXECUTE") & (F.col("commit_id") != RECONCILIATION))


def run_outcomes(audit: DataFrame) -> DataFrame:
    """Per executed commit: successes, failures, other statuses, first/last event, outcome."""
    return executed(audit).groupBy("commit_id").agg(
        F.count(F.when(F.col("status") == "SUCCESS", 1)).alias("n_success"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("n_failed"),
        F.count(F.when(~F.col("status").isin("SUCCESS", "FAILED"), 1)).alias("n_other"),
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
    ).withColumn("outcome", F.when(F.col("n_failed") > 0, "FAILED").otherwise("SUCCESS"))


def first_failures(rows: DataFrame) -> DataFrame:
    """Per commit with a FAILED row: the earliest failure and the successes before it."""
    failed = rows.where(F.col("status") == "FAILED").groupBy("commit_id").agg(
        F.min(F.struct("event_ts", "statement")).alias("f")
    ).select("commit_id", F.col("f.event_ts").alias("failed_at"), F.col("f.statement").alias("failed_statement"))
    ok = rows.where(F.col("status") == "SUCCESS").select("commit_id", F.col("event_ts").alias("_ts"))
    # An inner join, which adaptive execution can split on either side when one
    # commit's run holds a large share of the log; then one row per commit.
    counts = ok.join(failed.select("commit_id", "failed_at"), "commit_id").where(
        F.col("_ts") < F.col("failed_at")
    ).groupBy("commit_id").agg(F.count(F.lit(1)).alias("_n"))
    return failed.join(counts, "commit_id", "left").select(
        "commit_id", "failed_at", "failed_statement", F.coalesce("_n", F.lit(0)).alias("n_success_before")
    )


def partial_executions(audit: DataFrame, files: DataFrame) -> DataFrame:
    """Commits whose run stopped at a failure, with what ran and script lengths."""
    rows = clean_audit(audit).where(F.col("action") == "EXECUTE")
    fails = first_failures(rows).withColumnRenamed("n_success_before", "n_before")
    lengths = S.script_overview(files).groupBy("commit_id").agg(
        F.sum("n_statements").alias("n_script_statements")
    )
    return fails.join(lengths, "commit_id", "left").select(
        "commit_id", "failed_at", "failed_statement", "n_before",
        F.coalesce("n_script_statements", F.lit(0)).cast("bigint").alias("n_script_statements"),
    )


def failure_alerts(audit: DataFrame) -> DataFrame:
    """Failed migration runs: first failure, its statement, successes before it."""
    return first_failures(executed(audit))


def failure_rate_by_month(audit: DataFrame, commits: DataFrame) -> DataFrame:
    """Per repository and UTC month of a run's first event: runs, failures, share."""
    runs = run_outcomes(audit)
    repo = commits.select("commit_id", "repo_id").dropDuplicates(["commit_id"])
    return (
        runs.join(repo, "commit_id")
        .groupBy("repo_id", utc_month("first_event").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_runs"), F.count(F.when(F.col("outcome") == "FAILED", 1)).alias("n_failed"))
        .withColumn("failure_rate", F.col("n_failed") / F.col("n_runs"))
    )


def unprotected_risky_changes(audit: DataFrame, manifest: DataFrame) -> DataFrame:
    """Risky statements that succeeded without a recorded backup of their table."""
    rows = clean_audit(audit).where(
        (F.col("action") == "EXECUTE") & (F.col("status") == "SUCCESS") & S.is_risky(F.col("statement"))
    ).withColumn("table_name", S.risky_table_of(F.col("statement")))
    backed = manifest.select("commit_id", F.lower("original_table").alias("table_name")).distinct()
    return rows.join(backed, ["commit_id", "table_name"], "left_anti").select(
        "commit_id", "event_ts", "table_name", "statement"
    )


def audit_coverage(audit: DataFrame, files: DataFrame) -> DataFrame:
    """Per executed commit: expected statements, audited texts, matched, unmatched.

    Texts compare with white space collapsed; audited and expected texts are
    deduplicated per commit before the semi join on `(commit_id, text)`.
    """
    audited = clean_audit(audit).where(F.col("action") == "EXECUTE").select(
        "commit_id", collapse_ws("statement").alias("text")
    ).distinct()
    expected = S.distinct_statements(files, keep=("commit_id",)).select(
        "commit_id", collapse_ws("statement").alias("text")
    )
    n_expected = expected.groupBy("commit_id").agg(F.count(F.lit(1)).alias("n_expected"))
    matched = audited.join(expected.distinct(), ["commit_id", "text"], "left_semi").groupBy("commit_id").agg(
        F.count(F.lit(1)).alias("n_matched")
    )
    n_audited = audited.groupBy("commit_id").agg(F.count(F.lit(1)).alias("n_audited"))
    return (
        n_audited.join(n_expected, "commit_id")
        .join(matched, "commit_id", "left")
        .select(
            "commit_id", "n_expected", "n_audited",
            F.coalesce("n_matched", F.lit(0)).alias("n_matched"),
            (F.col("n_audited") - F.coalesce("n_matched", F.lit(0))).alias("n_unmatched"),
        )
    )


def migration_status(files: DataFrame, commits: DataFrame, audit: DataFrame) -> DataFrame:
    """Per commit with scripts: EMPTY, UNDONE by a revert, FAILED, APPLIED, REVERT or PENDING."""
    return status_of_scripts(S.script_overview(files), commits, audit)


def status_of_scripts(overview: DataFrame, commits: DataFrame, audit: DataFrame) -> DataFrame:
    """`migration_status` of scripts whose `script_overview` is at hand."""
    scripts = overview.groupBy("commit_id").agg(
        F.count(F.lit(1)).alias("n_scripts"), F.sum("n_statements").cast("bigint").alias("n_statements")
    )
    runs = run_outcomes(audit).select("commit_id", "last_event", "outcome")
    undone = revert_chains(commits).where("undone").select("commit_id", "undone")
    status = (
        F.when(F.col("n_statements") == 0, "EMPTY").when(F.col("undone"), "UNDONE")
        .when(F.col("outcome") == "FAILED", "FAILED").when(F.col("outcome") == "SUCCESS", "APPLIED")
        .when(F.col("is_revert"), "REVERT").otherwise("PENDING")
    )
    return scripts.join(runs, "commit_id", "left").join(undone, "commit_id", "left").join(
        flag_reverts(commits), "commit_id", "left"
    ).select("commit_id", "n_scripts", "n_statements", "last_event", status.alias("status"))


def resume_failed_runs(audit: DataFrame, files: DataFrame) -> DataFrame:
    """The statements each failed run has still to execute, in order.

    A statement is done once per success that the log holds for its text, so
    of two equal statements with one success the second remains.
    """
    failed = run_outcomes(audit).where("outcome = 'FAILED'").select("commit_id")
    stmts = S.distinct_statements(files, keep=("commit_id",)).join(failed, "commit_id", "left_semi").select(
        "commit_id", "script_id", "stmt_no", "statement", collapse_ws("statement").alias("text")
    )
    done = clean_audit(audit).where("action = 'EXECUTE' and status = 'SUCCESS'").groupBy(
        "commit_id", collapse_ws("statement").alias("text")
    ).agg(F.count(F.lit(1)).alias("n_done"))
    nth = row_numbers(stmts, ["commit_id", "text"], ["script_id", "stmt_no"], "nth")
    left = nth.join(done, ["commit_id", "text"], "left").where(F.col("nth") > F.coalesce("n_done", F.lit(0)))
    return row_numbers(left.drop("text", "nth", "n_done"), ["commit_id"], ["script_id", "stmt_no"], "step").select(
        "commit_id", F.col("step").cast("int").alias("step"), "script_id", "stmt_no", "statement"
    )


def unapproved_executions(files: DataFrame, verdicts: DataFrame, approvals: DataFrame, audit: DataFrame) -> DataFrame:
    """Scripts whose irreversible statements ran while the approval gate wasn't passed.

    The gate is judged as it stood at the first such run: requests made later
    don't exist yet, and decisions taken later are still open.
    """
    risky = S.classify_ddl(S.ddl_statements(files, keep=("commit_id",)), verdicts).where("classification = 'irreversible'").select(
        "script_id", "commit_id", "stmt_no", collapse_ws("statement").alias("text"))
    ran = clean_audit(audit).where("action = 'EXECUTE' and status = 'SUCCESS'").groupBy(
        "commit_id", collapse_ws("statement").alias("text")).agg(F.min("event_ts").alias("ran_at"))
    runs = risky.join(ran, ["commit_id", "text"]).groupBy("script_id", "commit_id").agg(
        F.min("ran_at").alias("first_run_at"), F.count(F.lit(1)).alias("n_run"))
    asked = approvals.join(runs.select("script_id", "first_run_at"), "script_id").where("requested_at <= first_run_at").withColumn(
        "decided_at", F.when(F.col("decided_at") <= F.col("first_run_at"), F.col("decided_at")))
    gate = approval_gate(runs.withColumn("needs_approval", F.lit(True)), asked).where("not approved")
    return runs.join(gate, "script_id").select(
        "script_id", "commit_id", "first_run_at", "n_run", F.col("gate_status").alias("gate_at_run"))


def out_of_order_runs(audit: DataFrame, commits: DataFrame) -> DataFrame:
    """Runs that began before every earlier migration in their commit's history had finished.

    Of the ancestors' runs the one that ended last is named.
    """
    runs = run_outcomes(audit).select("commit_id", "first_event", "last_event")
    links = parent_links(commits).join(runs.withColumnRenamed("commit_id", "node"), "node", "left").select(
        "node", "ptr", F.when(F.col("last_event").isNotNull(), F.struct("last_event", F.col("node").alias("commit_id"))).alias("value"))
    before = greatest_ahead(links).select(
        F.col("node").alias("commit_id"), F.col("greatest.commit_id").alias("blocking_commit_id"),
        F.col("greatest.last_event").alias("blocking_last_event"))
    repo = distinct_commits(commits).select("commit_id", "repo_id")
    return runs.join(before, "commit_id").where("first_event < blocking_last_event").join(repo, "commit_id").select(
        "commit_id", "repo_id", "first_event", "blocking_commit_id", "blocking_last_event")


# The words that a statement's shape keeps.
SHAPE_KEYWORDS = (
    "add alter as by column columns create delete drop exists from if insert into join matched merge not on or "
    "overwrite partitioned rename replace schema select set table tblproperties to truncate update using values view "
    "when where"
).split()


def statement_shape(statement: F.Column) -> F.Column:
    """The statement's keywords, with one `?` for each run of other words and literals."""
    words = F.regexp_extract_all(F.lower(statement), F.lit(r"('[^']*'|[\p{L}\p{N}_]+)"), F.lit(1))
    # Other words become empty, so a run of them leaves two or more spaces.
    kept = F.transform(words, lambda w: F.when(w.isin(SHAPE_KEYWORDS), w).otherwise(""))
    joined = F.array_join(F.concat(F.array(F.lit("^")), kept, F.array(F.lit("$"))), " ")
    return F.regexp_replace(F.regexp_replace(joined, " {2,}", " ? "), r"^\^ ?| ?\$$", "")


def failing_statement_shapes(audit: DataFrame) -> DataFrame:
    """Statement shapes with a failure, most failures first, and their failure rate."""
    rows = clean_audit(audit).where("action = 'EXECUTE' and status in ('SUCCESS', 'FAILED')").select(
        statement_shape(F.col("statement")).alias("shape"), "commit_id", (F.col("status") == "FAILED").cast("int").alias("failed")
    )
    shapes = rows.groupBy("shape", "commit_id").agg(F.sum("failed").alias("f"), F.count(F.lit(1)).alias("n")).groupBy("shape").agg(
        F.sum("f").alias("n_failed"), F.count(F.when(F.col("f") > 0, 1)).alias("n_commits"), F.sum("n").alias("n_executed")
    ).where("n_failed > 0")
    return row_numbers(shapes, [], [F.desc("n_failed"), F.asc("shape")], "rank").select(
        "rank", "shape", "n_failed", "n_commits", "n_executed", (F.col("n_failed") / F.col("n_executed")).alias("failure_rate")
    )
