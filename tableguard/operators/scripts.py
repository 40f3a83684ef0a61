"""Migration-script analysis as DataFrame transforms over a table of script files.

A script file is one row `(script_id, repo_id, commit_id, text, ...)`. Its
statements are derived inside that row with higher-order array functions, so
splitting, typing and most per-script summaries are narrow transforms: no
shuffle, no window and no Python. Only the removal of re-ingested copies (rows
sharing a `script_id`) and joins with other tables shuffle, and per-script
summaries are deduplicated *after* they are reduced to a few columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableguard.functions import patterns as P
from tableguard.functions.labels import usable_label
from tableguard.functions.text import collapse_ws, split_lines, strip

STATEMENT_COLUMNS = ["script_id", "stmt_no", "statement", "ambiguous"]


# --------------------------------------------------------------------------
# Per-statement expressions (usable on a column or inside an array lambda)
# --------------------------------------------------------------------------


def statements_of(text: Column | str) -> Column:
    """The ordered statements of a script text, as `array<string>`.

    Lines are split at LF, CRLF or CR and stripped; blank lines and lines
    starting with `--` are skipped. The remaining lines are joined with one
    space, and a statement ends after a line that ends in `;` (kept). An
    unterminated tail is a statement as well. NULL or empty text gives `[]`.
    """
    lines = F.transform(split_lines(text), strip)
    kept = F.filter(lines, lambda line: (line != "") & ~line.startswith("--"))
    joined = F.array_join(kept, "\n")
    parts = F.split(joined, r"(?<=;)\n", -1)
    stmts = F.transform(parts, lambda s: F.regexp_replace(s, "\n", " "))
    return F.coalesce(F.filter(stmts, lambda s: s != ""), F.array().cast("array<string>"))


def without_literals(stmt: Column) -> Column:
    """The statement with quoted literals and its final `;` removed."""
    return F.regexp_replace(F.regexp_replace(stmt, P.QUOTED_LITERAL, ""), ";$", "")


def starts_with_block_comment(stmt: Column) -> Column:
    return stmt.startswith("/*")


def has_inline_comment(stmt: Column) -> Column:
    return F.instr(without_literals(stmt), "--") > 0


def has_several_statements(stmt: Column) -> Column:
    return F.instr(without_literals(stmt), ";") > 0


def is_ambiguous(stmt: Column) -> Column:
    """Boundaries cannot be trusted: a leading block comment, or a `--` or `;`
    outside quoted literals other than the final `;`."""
    return stmt.startswith("/*") | without_literals(stmt).rlike(";|--")


def ddl_type_of(stmt: Column) -> Column:
    """CREATE, ALTER, DROP or TRUNCATE (upper case); NULL for other statements."""
    word = F.upper(F.regexp_extract(stmt, P.DDL_TYPE, 1))
    return F.when(word != "", word)


def rule_class_of(stmt: Column, ddl_type: Column) -> Column:
    """The fallback rule: DROP, TRUNCATE, DROP COLUMN and CREATE OR REPLACE TABLE
    are irreversible; every other DDL statement is reversible."""
    irreversible = (
        ddl_type.isin("DROP", "TRUNCATE")
        | stmt.rlike(P.DROP_COLUMN_STMT)
        | stmt.rlike(P.CREATE_OR_REPLACE_STMT)
    )
    return F.when(irreversible, "irreversible").otherwise("reversible")


def extracted(stmt: Column, pattern: str, group: int = 1) -> Column:
    """A regex group, NULL (not empty) when the pattern does not match."""
    value = F.regexp_extract(stmt, pattern, group)
    return F.when(value != "", value)


def is_risky(stmt: Column) -> Column:
    return stmt.rlike(P.RISKY)


def risky_table_of(stmt: Column) -> Column:
    """Lower-cased table a risky statement changes; NULL when unreadable."""
    return F.lower(extracted(stmt, P.RISKY_TABLE))


def changed_table_of(stmt: Column) -> Column:
    """Lower-cased table a table DDL statement names; NULL for other DDL."""
    return F.lower(extracted(stmt, P.CHANGED_TABLE))


def undo_line_of(stmt: Column, ddl_type: Column) -> Column:
    """The single undo line of a DDL statement, without backup information.

    Rules are tried in order and match from the statement's start; keywords
    match in any case and names keep the case they were written in.
    """
    t = extracted(stmt, P.ALTER_TABLE)
    return (
        F.when(
            stmt.rlike(P.CREATE_TABLE),
            F.concat(F.lit("DROP TABLE IF EXISTS "), extracted(stmt, P.CREATE_TABLE), F.lit(";")),
        )
        .when(ddl_type == "CREATE", F.lit("-- Unsupported DDL type: CREATE"))
        .when((ddl_type == "ALTER") & t.isNull(), F.lit("-- Could not detect table name for ALTER"))
        .when(
            stmt.rlike(P.ADD_COLUMN),
            F.concat(
                F.lit("ALTER TABLE "), t, F.lit(" DROP COLUMN "),
                extracted(stmt, P.ADD_COLUMN, 2), F.lit(";"),
            ),
        )
        .when(
            stmt.rlike(P.RENAME_COLUMN),
            F.concat(
                F.lit("ALTER TABLE "), t, F.lit(" RENAME COLUMN "),
                extracted(stmt, P.RENAME_COLUMN, 3), F.lit(" TO "),
                extracted(stmt, P.RENAME_COLUMN, 2), F.lit(";"),
            ),
        )
        .when(
            stmt.rlike(P.DROP_COLUMN),
            F.concat(F.lit("-- DROP COLUMN detected on "), t, F.lit(": manual restore required")),
        )
        .when(ddl_type == "ALTER", F.concat(F.lit("-- Unsupported ALTER operation on "), t))
        .when(
            ddl_type.isin("DROP", "TRUNCATE"),
            F.concat(F.lit("-- Metadata not found for "), ddl_type, F.lit(": manual restore required")),
        )
    )


def fingerprint_of(stmt: Column) -> Column:
    """The statement's shape: literals and standalone numbers masked, lower case,
    white space collapsed."""
    masked = F.regexp_replace(stmt, P.QUOTED_LITERAL, "?")
    masked = F.regexp_replace(masked, r"\b[0-9]+(\.[0-9]+)?\b", "?")
    return collapse_ws(F.lower(masked))


# --------------------------------------------------------------------------
# Table-level operators
# --------------------------------------------------------------------------


def spread(files: DataFrame) -> DataFrame:
    """Spread file rows over the cluster when the input arrives in fewer
    partitions than there are cores, since splitting is CPU-bound per row.
    Inputs already split at least that finely are left as they are."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores)
    return files


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per `script_id`; rows sharing one are re-ingested copies."""
    return files.dropDuplicates(["script_id"])


def file_statements(files: DataFrame, keep: tuple[str, ...] = ("repo_id", "commit_id")) -> DataFrame:
    """Statements of each file row, with `stmt_no` from 1 and the ambiguity flag."""
    df = files.select("script_id", *keep, F.posexplode(statements_of("text")).alias("pos", "statement"))
    return df.select(
        "script_id",
        *keep,
        (F.col("pos") + 1).cast("int").alias("stmt_no"),
        "statement",
        is_ambiguous(F.col("statement")).alias("ambiguous"),
    )


def distinct_statements(files: DataFrame, keep: tuple[str, ...] = ("repo_id", "commit_id")) -> DataFrame:
    """Statements of every distinct script.

    Files are split where they are read and copies are removed afterwards
    by `(script_id, stmt_no)`: copies of a script yield identical rows, and the
    shuffle then carries statements without comments or blank lines.
    """
    return file_statements(spread(files), keep=keep).dropDuplicates(["script_id", "stmt_no"])


def split_statements(files: DataFrame) -> DataFrame:
    """`(script_id, stmt_no, statement, ambiguous)` for every distinct script."""
    return distinct_statements(files, keep=()).select(*STATEMENT_COLUMNS)


def with_ddl_type(statements: DataFrame) -> DataFrame:
    return statements.withColumn("ddl_type", ddl_type_of(F.col("statement")))


def extract_ddl(statements: DataFrame) -> DataFrame:
    """Keep DDL statements and name their type (CREATE, ALTER, DROP or TRUNCATE)."""
    return with_ddl_type(statements).where(F.col("ddl_type").isNotNull())


def ddl_statements(files: DataFrame, keep: tuple[str, ...] = ("repo_id", "commit_id")) -> DataFrame:
    """DDL statements of distinct scripts, with file columns in `keep`."""
    return extract_ddl(distinct_statements(files, keep=keep))


def verdict_summary(verdicts: DataFrame) -> DataFrame:
    """Per `(script_id, stmt_no)`: how many verdicts, and whether any says irreversible.

    Partial aggregation happens before the shuffle, so repeated verdicts on
    one statement cost one row each per task, not per verdict.
    """
    return verdicts.groupBy("script_id", "stmt_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_verdicts"),
        F.coalesce(F.bool_or(usable_label("label") == "irreversible"), F.lit(False)).alias("raised_by_verdict"),
    )


def classify_ddl(ddl: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Label each DDL statement by the fallback rule; a verdict may raise the
    label to irreversible but never lower it.

    Adds `rule_class`, `classification` and `n_verdicts`; keeps the input columns.
    """
    df = ddl.withColumn("rule_class", rule_class_of(F.col("statement"), F.col("ddl_type")))
    if verdicts is None:
        df = df.withColumn("n_verdicts", F.lit(0)).withColumn("raised_by_verdict", F.lit(False))
    else:
        df = (
            df.join(verdict_summary(verdicts), ["script_id", "stmt_no"], "left")
            .withColumn("n_verdicts", F.coalesce("n_verdicts", F.lit(0)))
            .withColumn("raised_by_verdict", F.coalesce("raised_by_verdict", F.lit(False)))
        )
    irreversible = (F.col("rule_class") == "irreversible") | F.col("raised_by_verdict")
    return df.withColumn(
        "classification", F.when(irreversible, "irreversible").otherwise("reversible")
    )


def script_overview(files: DataFrame) -> DataFrame:
    """Per distinct script, counts computed inside the file row (no explode).

    `n_statements`, `n_ddl`, `is_drop` (a DDL of type DROP) and `ambiguous`.
    Each file row is reduced first; copies are removed from the small result.
    """
    split = spread(files).select(
        "script_id", "repo_id", "commit_id", F.transform(statements_of("text"), lambda s: F.struct(
            ddl_type_of(s).alias("t"), is_ambiguous(s).alias("a")
        )).alias("s")
    )
    per_file = split.select(
        "script_id",
        "repo_id",
        "commit_id",
        F.size("s").cast("int").alias("n_statements"),
        F.size(F.filter("s", lambda x: x["t"].isNotNull())).cast("int").alias("n_ddl"),
        F.exists("s", lambda x: F.coalesce(x["t"] == "DROP", F.lit(False))).alias("is_drop"),
        F.exists("s", lambda x: x["a"]).alias("ambiguous"),
    )
    return per_file.dropDuplicates(["script_id"])


def script_rows(files: DataFrame) -> DataFrame:
    """One row per distinct script with its repository and commit; the text
    column is not read."""
    return distinct_files(files.select("script_id", "repo_id", "commit_id"))


def summarize_statements(statements: DataFrame, scripts: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Per script: statement and DDL counts, any DROP, any irreversible DDL
    (verdicts included), any ambiguous statement.

    `statements` holds the distinct statements `(script_id, stmt_no,
    statement, ambiguous)`; `scripts` one row per script with `repo_id` and
    `commit_id`. The verdict join runs on the statement key the statements
    are already partitioned by, and one partial aggregation per script
    follows. Scripts without statements get 0 and false.
    """
    typed = classify_ddl(with_ddl_type(statements.select("script_id", "stmt_no", "statement", "ambiguous")), verdicts)
    is_ddl = F.col("ddl_type").isNotNull()
    irreversible = is_ddl & (F.col("classification") == "irreversible")
    per_script = typed.groupBy("script_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_statements"),
        F.count("ddl_type").cast("int").alias("n_ddl"),
        F.bool_or(F.coalesce(F.col("ddl_type") == "DROP", F.lit(False))).alias("is_drop"),
        F.bool_or(irreversible).alias("needs_approval"),
        F.bool_or("ambiguous").alias("ambiguous"),
        F.sum(irreversible.cast("int")).cast("int").alias("n_irreversible"),
        F.sum((irreversible & (F.col("rule_class") == "reversible")).cast("int")).cast("int").alias("n_raised"),
    )
    zero, false = F.lit(0), F.lit(False)
    return scripts.select("script_id", "repo_id", "commit_id").join(per_script, "script_id", "left").select(
        "script_id", "repo_id", "commit_id",
        F.coalesce("n_statements", zero).alias("n_statements"),
        F.coalesce("n_ddl", zero).alias("n_ddl"),
        F.coalesce("is_drop", false).alias("is_drop"),
        F.coalesce("needs_approval", false).alias("needs_approval"),
        F.coalesce("ambiguous", false).alias("ambiguous"),
        F.coalesce("n_irreversible", zero).alias("n_irreversible"),
        F.coalesce("n_raised", zero).alias("n_raised"),
    )


def summarize_scripts(files: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Per distinct script: DDL count, any DROP, any irreversible (verdicts
    included), any ambiguous statement. Scripts without DDL get 0 and false.
    Each text is split once."""
    return summarize_statements(distinct_statements(files, keep=()), script_rows(files), verdicts)


def plan_backups(statements: DataFrame) -> DataFrame:
    """Per script and table, the first risky statement: the snapshot goes before it.

    A risky statement whose table cannot be read yields a NULL table, which
    counts as one value and makes execution refuse the statement.
    """
    risky = statements.where(is_risky(F.col("statement")))
    return (
        risky.withColumn("table_name", risky_table_of(F.col("statement")))
        .groupBy("script_id", "table_name")
        .agg(F.min("stmt_no").alias("stmt_no"))
    )


def invert_ddl(ddl: DataFrame) -> DataFrame:
    """One undo line (step 1) per DDL statement, by the fixed inverse rules."""
    return ddl.select(
        "script_id",
        "stmt_no",
        F.lit(1).alias("step"),
        undo_line_of(F.col("statement"), F.col("ddl_type")).alias("rollback_sql"),
    )


NO_ROLLBACK = "-- No rollback required"


def assemble_rollback(files: DataFrame) -> DataFrame:
    """Per distinct script, the undo lines joined last statement first.

    Every DDL statement has exactly one undo line, so the text is assembled
    inside the file row; no statement rows are materialised or shuffled.
    """
    typed = spread(files).select("script_id", F.transform(
        statements_of("text"), lambda s: F.struct(s.alias("s"), ddl_type_of(s).alias("t"))
    ).alias("st"))
    lines = typed.select("script_id", F.transform(
        F.filter("st", lambda x: x["t"].isNotNull()), lambda x: undo_line_of(x["s"], x["t"])
    ).alias("lines"))
    text = F.when(F.size("lines") > 0, F.array_join(F.reverse("lines"), "\n")).otherwise(F.lit(NO_ROLLBACK))
    return lines.select("script_id", text.alias("rollback_sql")).dropDuplicates(["script_id"])


def join_undo_lines(lines: DataFrame, scripts: DataFrame) -> DataFrame:
    """Join `(script_id, stmt_no, step, rollback_sql)` rows into one text per script,
    higher `stmt_no` first, then by step; scripts without lines get the
    no-rollback text. `scripts` holds one row per script id."""
    ordered = lines.groupBy("script_id").agg(
        F.array_sort(
            F.collect_list(F.struct((-F.col("stmt_no")).alias("k"), "step", "rollback_sql"))
        ).alias("lines")
    )
    text = F.array_join(F.transform("lines", lambda x: x["rollback_sql"]), "\n")
    return scripts.select("script_id").join(ordered, "script_id", "left").select(
        "script_id", F.coalesce(text, F.lit(NO_ROLLBACK)).alias("rollback_sql")
    )


def rollback_text(statements: DataFrame, scripts: DataFrame) -> DataFrame:
    """Per script in `scripts`, its undo lines joined last statement first,
    from already split statements."""
    return join_undo_lines(invert_ddl(extract_ddl(statements)), scripts)


def ambiguity_report(statements: DataFrame) -> DataFrame:
    """One row per ambiguous statement and reason: `block_comment`,
    `inline_comment` or `multiple_statements`."""
    stmt = F.col("statement")
    reasons = F.filter(
        F.array(
            F.when(starts_with_block_comment(stmt), F.lit("block_comment")),
            F.when(has_inline_comment(stmt), F.lit("inline_comment")),
            F.when(has_several_statements(stmt), F.lit("multiple_statements")),
        ),
        lambda r: r.isNotNull(),
    )
    keep = [c for c in statements.columns if c in ("script_id", "stmt_no", "repo_id")]
    return statements.where("ambiguous").select(*keep, F.explode(reasons).alias("reason"))


def statement_fingerprints(statements: DataFrame, top: int = 100) -> DataFrame:
    """The `top` most frequent statement shapes, ranked by count then text.

    Counting is two-level, by (shape, script) then by shape, so a shape that
    dominates the corpus is reduced map-side instead of landing in one task;
    the top-k is a distributed take-ordered, not a global sort.
    """
    per_script = statements.groupBy(fingerprint_of(F.col("statement")).alias("fingerprint"), "script_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_shape = per_script.groupBy("fingerprint").agg(
        F.sum("n").alias("n_statements"), F.count(F.lit(1)).alias("n_scripts")
    )
    best = per_shape.orderBy(F.desc("n_statements"), F.asc("fingerprint")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("n_statements"), F.asc("fingerprint")))
    return best.select(rank.cast("int").alias("rank"), "fingerprint", "n_statements", "n_scripts")


def pre_snapshot_changes(statements: DataFrame) -> DataFrame:
    """Data changes a script makes to a table before that table's snapshot."""
    snaps = plan_backups(statements).where(F.col("table_name").isNotNull()).withColumnRenamed(
        "stmt_no", "backup_stmt_no"
    )
    writes = statements.select(
        "script_id", "stmt_no", F.lower(extracted(F.col("statement"), P.WRITTEN_TABLE)).alias("table_name")
    ).where(F.col("table_name").isNotNull())
    return (
        writes.join(snaps, ["script_id", "table_name"])
        .where(F.col("stmt_no") < F.col("backup_stmt_no"))
        .select("script_id", "table_name", "stmt_no", "backup_stmt_no")
    )
