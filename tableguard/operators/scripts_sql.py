"""Reference SQL (DuckDB dialect) for the script-analysis jobs.

Each constant states, over the history tables registered as views under their
own names, what the job of the same name returns. The splitting and typing
rules are written again in plain SQL list functions, independently of the
Spark expressions, and share only the regex patterns.
"""

from __future__ import annotations

from tableguard.functions import patterns as P


def lit(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


# Characters stripped from both ends of a line: every character Python's
# str.isspace() accepts, as DuckDB chr() codes.
WS_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
WS = "(" + " || ".join(f"chr({c})" for c in WS_CODES) + ")"

AMBIGUOUS = (
    "(starts_with(statement, '/*') OR "
    f"regexp_replace(regexp_replace(statement, {lit(P.QUOTED_LITERAL)}, '', 'g'), ';$', '') LIKE '%;%' OR "
    f"regexp_replace(regexp_replace(statement, {lit(P.QUOTED_LITERAL)}, '', 'g'), ';$', '') LIKE '%--%')"
)

# statements(script_id, repo_id, commit_id, stmt_no, statement, ambiguous, ddl_type)
STATEMENTS_CTE = f"""
files AS (SELECT DISTINCT ON (script_id) * FROM migration_files ORDER BY script_id),
kept AS (
  SELECT script_id, repo_id, commit_id,
         list_filter(
           list_transform(regexp_split_to_array(coalesce(text, ''), '\\r\\n|\\r|\\n'), lambda l: trim(l, {WS})),
           lambda l: l <> '' AND NOT starts_with(l, '--')) AS lines
  FROM files),
pieces AS (
  SELECT script_id, repo_id, commit_id, string_split(array_to_string(lines, chr(10)), ';' || chr(10)) AS p FROM kept),
stmt_lists AS (
  SELECT script_id, repo_id, commit_id,
         list_filter(list_transform(p, lambda x, i: replace(CASE WHEN i < len(p) THEN x || ';' ELSE x END, chr(10), ' ')),
                     lambda s: s <> '') AS stmts
  FROM pieces),
exploded AS (
  SELECT script_id, repo_id, commit_id, unnest(stmts) AS statement, unnest(generate_series(1, len(stmts))) AS n
  FROM stmt_lists),
statements AS (
  SELECT script_id, repo_id, commit_id, CAST(n AS INTEGER) AS stmt_no, statement,
         {AMBIGUOUS} AS ambiguous,
         nullif(upper(regexp_extract(statement, {lit(P.DDL_TYPE)}, 1)), '') AS ddl_type
  FROM exploded),
ddl AS (
  SELECT *, CASE WHEN ddl_type IN ('DROP', 'TRUNCATE')
                   OR regexp_matches(statement, {lit(P.DROP_COLUMN_STMT)})
                   OR regexp_matches(statement, {lit(P.CREATE_OR_REPLACE_STMT)})
                 THEN 'irreversible' ELSE 'reversible' END AS rule_class
  FROM statements WHERE ddl_type IS NOT NULL)
"""

USABLE_LABEL = (
    "CASE WHEN lower(trim(label, {ws})) IN ('reversible', 'irreversible') THEN lower(trim(label, {ws})) "
    "WHEN lower(trim(json_extract_string(try_cast(trim(label, {ws}) AS JSON), '$.classification'), {ws})) "
    "IN ('reversible', 'irreversible') "
    "THEN lower(trim(json_extract_string(try_cast(trim(label, {ws}) AS JSON), '$.classification'), {ws})) END"
).format(ws=WS)

CLASSIFIED_CTE = STATEMENTS_CTE + f""",
verdict_agg AS (
  SELECT script_id, stmt_no, count(*) AS n_verdicts,
         coalesce(bool_or({USABLE_LABEL} = 'irreversible'), false) AS raised
  FROM ddl_verdicts GROUP BY script_id, stmt_no),
classified AS (
  SELECT d.*, CAST(coalesce(v.n_verdicts, 0) AS INTEGER) AS n_verdicts,
         CASE WHEN d.rule_class = 'irreversible' OR coalesce(v.raised, false) THEN 'irreversible'
              ELSE 'reversible' END AS classification
  FROM ddl d LEFT JOIN verdict_agg v USING (script_id, stmt_no))
"""

SPLIT_STATEMENTS_SQL = f"WITH {STATEMENTS_CTE} SELECT script_id, stmt_no, statement, ambiguous FROM statements"

EXTRACT_DDL_SQL = f"WITH {STATEMENTS_CTE} SELECT script_id, stmt_no, statement, ambiguous, ddl_type FROM ddl"

CLASSIFY_DDL_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT script_id, stmt_no, ddl_type, rule_class, classification, n_verdicts FROM classified"""

SUMMARIZE_SCRIPTS_SQL = f"""WITH {CLASSIFIED_CTE},
per_script AS (
  SELECT script_id, count(*) AS n_ddl, bool_or(ddl_type = 'DROP') AS is_drop,
         bool_or(classification = 'irreversible') AS needs_approval
  FROM classified GROUP BY script_id),
amb AS (SELECT script_id, bool_or(ambiguous) AS ambiguous FROM statements GROUP BY script_id)
SELECT f.script_id, CAST(coalesce(p.n_ddl, 0) AS INTEGER) AS n_ddl, coalesce(p.is_drop, false) AS is_drop,
       coalesce(p.needs_approval, false) AS needs_approval, coalesce(a.ambiguous, false) AS ambiguous
FROM files f LEFT JOIN per_script p USING (script_id) LEFT JOIN amb a USING (script_id)"""

PLAN_BACKUPS_SQL = f"""WITH {STATEMENTS_CTE}
SELECT script_id, nullif(lower(regexp_extract(statement, {lit(P.RISKY_TABLE)}, 1)), '') AS table_name,
       min(stmt_no) AS stmt_no
FROM statements WHERE regexp_matches(statement, {lit(P.RISKY)})
GROUP BY ALL"""


def _x(pattern: str, group: int = 1) -> str:
    return f"regexp_extract(statement, {lit(pattern)}, {group})"


UNDO_LINE = f"""CASE
  WHEN regexp_matches(statement, {lit(P.CREATE_TABLE)}) THEN 'DROP TABLE IF EXISTS ' || {_x(P.CREATE_TABLE)} || ';'
  WHEN ddl_type = 'CREATE' THEN '-- Unsupported DDL type: CREATE'
  WHEN ddl_type = 'ALTER' AND NOT regexp_matches(statement, {lit(P.ALTER_TABLE)})
    THEN '-- Could not detect table name for ALTER'
  WHEN regexp_matches(statement, {lit(P.ADD_COLUMN)})
    THEN 'ALTER TABLE ' || {_x(P.ADD_COLUMN)} || ' DROP COLUMN ' || {_x(P.ADD_COLUMN, 2)} || ';'
  WHEN regexp_matches(statement, {lit(P.RENAME_COLUMN)})
    THEN 'ALTER TABLE ' || {_x(P.RENAME_COLUMN)} || ' RENAME COLUMN ' || {_x(P.RENAME_COLUMN, 3)}
         || ' TO ' || {_x(P.RENAME_COLUMN, 2)} || ';'
  WHEN regexp_matches(statement, {lit(P.DROP_COLUMN)})
    THEN '-- DROP COLUMN detected on ' || {_x(P.DROP_COLUMN)} || ': manual restore required'
  WHEN ddl_type = 'ALTER' THEN '-- Unsupported ALTER operation on ' || {_x(P.ALTER_TABLE)}
  ELSE '-- Metadata not found for ' || ddl_type || ': manual restore required'
END"""

INVERT_DDL_SQL = f"""WITH {STATEMENTS_CTE}
SELECT script_id, stmt_no, 1 AS step, {UNDO_LINE} AS rollback_sql FROM ddl"""

ASSEMBLE_ROLLBACK_SQL = f"""WITH {STATEMENTS_CTE},
lines AS (SELECT script_id, stmt_no, {UNDO_LINE} AS l FROM ddl)
SELECT f.script_id,
       coalesce((SELECT string_agg(l, chr(10) ORDER BY stmt_no DESC) FROM lines x WHERE x.script_id = f.script_id),
                '-- No rollback required') AS rollback_sql
FROM files f"""

AMBIGUITY_REPORT_SQL = f"""WITH {STATEMENTS_CTE},
reduced AS (
  SELECT script_id, stmt_no, repo_id, statement,
         regexp_replace(regexp_replace(statement, {lit(P.QUOTED_LITERAL)}, '', 'g'), ';$', '') AS r
  FROM statements WHERE ambiguous)
SELECT script_id, stmt_no, repo_id, 'block_comment' AS reason FROM reduced WHERE starts_with(statement, '/*')
UNION ALL SELECT script_id, stmt_no, repo_id, 'inline_comment' FROM reduced WHERE r LIKE '%--%'
UNION ALL SELECT script_id, stmt_no, repo_id, 'multiple_statements' FROM reduced WHERE r LIKE '%;%'"""

STATEMENT_FINGERPRINTS_SQL = f"""WITH {STATEMENTS_CTE},
fp AS (
  SELECT script_id,
         trim(regexp_replace(lower(regexp_replace(regexp_replace(statement, {lit(P.QUOTED_LITERAL)}, '?', 'g'),
              '\\b[0-9]+(\\.[0-9]+)?\\b', '?', 'g')), '\\s+', ' ', 'g'), {WS}) AS fingerprint
  FROM statements),
agg AS (SELECT fingerprint, count(*) AS n_statements, count(DISTINCT script_id) AS n_scripts FROM fp GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_statements DESC, fingerprint) AS INTEGER) AS rank,
       fingerprint, n_statements, n_scripts
FROM agg ORDER BY n_statements DESC, fingerprint LIMIT 100"""

PRE_SNAPSHOT_CHANGES_SQL = f"""WITH {STATEMENTS_CTE},
snaps AS (
  SELECT script_id, lower(regexp_extract(statement, {lit(P.RISKY_TABLE)}, 1)) AS table_name, min(stmt_no) AS backup_stmt_no
  FROM statements WHERE regexp_matches(statement, {lit(P.RISKY)})
    AND regexp_extract(statement, {lit(P.RISKY_TABLE)}, 1) <> ''
  GROUP BY ALL),
writes AS (
  SELECT script_id, stmt_no, lower(regexp_extract(statement, {lit(P.WRITTEN_TABLE)}, 1)) AS table_name
  FROM statements WHERE regexp_extract(statement, {lit(P.WRITTEN_TABLE)}, 1) <> '')
SELECT w.script_id, w.table_name, w.stmt_no, s.backup_stmt_no
FROM writes w JOIN snaps s USING (script_id, table_name) WHERE w.stmt_no < s.backup_stmt_no"""

DETECT_CHANGES_SQL = f"""WITH {STATEMENTS_CTE},
agg AS (
  SELECT script_id, count(*) AS n_statements, count(ddl_type) AS n_ddl,
         coalesce(bool_or(ddl_type = 'DROP'), false) AS is_drop, bool_or(ambiguous) AS ambiguous
  FROM statements GROUP BY script_id)
SELECT f.script_id, f.repo_id, f.commit_id, CAST(coalesce(a.n_statements, 0) AS INTEGER) AS n_statements,
       CAST(coalesce(a.n_ddl, 0) AS INTEGER) AS n_ddl, coalesce(a.is_drop, false) AS is_drop,
       coalesce(a.ambiguous, false) AS ambiguous
FROM files f LEFT JOIN agg a USING (script_id)"""

CLASSIFY_CHANGES_SQL = f"""WITH {CLASSIFIED_CTE},
agg AS (
  SELECT script_id, count(*) AS n_ddl, count(*) FILTER (WHERE classification = 'irreversible') AS n_irr,
         count(*) FILTER (WHERE rule_class = 'reversible' AND classification = 'irreversible') AS n_raised,
         bool_or(ddl_type = 'DROP') AS is_drop
  FROM classified GROUP BY script_id)
SELECT f.script_id, CAST(coalesce(n_ddl, 0) AS INTEGER) AS n_ddl, CAST(coalesce(n_irr, 0) AS INTEGER) AS n_irreversible,
       CAST(coalesce(n_raised, 0) AS INTEGER) AS n_raised, coalesce(n_irr, 0) > 0 AS needs_approval,
       coalesce(is_drop, false) AS is_drop
FROM files f LEFT JOIN agg USING (script_id)"""

TOP_RISKY_TABLES_SQL = f"""WITH {CLASSIFIED_CTE},
hits AS (
  SELECT repo_id, lower(regexp_extract(statement, {lit(P.RISKY_TABLE)}, 1)) AS table_name
  FROM classified WHERE classification = 'irreversible' AND regexp_extract(statement, {lit(P.RISKY_TABLE)}, 1) <> ''),
counts AS (SELECT repo_id, table_name, count(*) AS n_irreversible FROM hits GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY repo_id ORDER BY n_irreversible DESC, table_name) AS INTEGER) AS rank
           FROM counts)
SELECT repo_id, rank, table_name, n_irreversible FROM ranked WHERE rank <= 10"""

TABLE_CHANGE_HISTORY_SQL = f"""WITH {STATEMENTS_CTE},
commits AS (SELECT DISTINCT ON (commit_id) commit_id, committed_at FROM git_commits ORDER BY commit_id),
named AS (
  SELECT d.repo_id, lower(regexp_extract(statement, {lit(P.CHANGED_TABLE)}, 1)) AS table_name, c.committed_at,
         d.script_id, d.stmt_no, d.ddl_type
  FROM ddl d JOIN commits c USING (commit_id)
  WHERE regexp_extract(statement, {lit(P.CHANGED_TABLE)}, 1) <> '')
SELECT repo_id, table_name,
       CAST(row_number() OVER (PARTITION BY repo_id, table_name ORDER BY committed_at, script_id, stmt_no) AS INTEGER) AS seq,
       committed_at, script_id, stmt_no, ddl_type
FROM named"""

DDL_ACTIVITY_BY_MONTH_SQL = f"""WITH {STATEMENTS_CTE},
commits AS (SELECT DISTINCT ON (commit_id) commit_id, committed_at FROM git_commits ORDER BY commit_id)
SELECT d.repo_id, CAST(date_trunc('month', timezone('UTC', c.committed_at)) AS DATE) AS month, d.ddl_type,
       count(*) AS n_statements, count(DISTINCT d.script_id) AS n_scripts
FROM ddl d JOIN commits c USING (commit_id) GROUP BY ALL"""

VERDICT_DISAGREEMENT_SQL = f"""WITH {STATEMENTS_CTE},
v AS (SELECT verdict_id, script_id, stmt_no, model, {USABLE_LABEL} AS label FROM ddl_verdicts)
SELECT v.verdict_id, v.script_id, v.stmt_no, v.model, v.label, d.rule_class
FROM v JOIN ddl d USING (script_id, stmt_no) WHERE v.label IS NOT NULL AND v.label <> d.rule_class"""

MODEL_AGREEMENT_SQL = f"""WITH {STATEMENTS_CTE},
v AS (SELECT script_id, stmt_no, model, {USABLE_LABEL} AS label FROM ddl_verdicts),
j AS (SELECT v.model, v.label, d.rule_class FROM v LEFT JOIN ddl d USING (script_id, stmt_no))
SELECT model, count(*) AS n_verdicts, count(*) FILTER (WHERE rule_class IS NULL) AS n_unmatched,
       count(*) FILTER (WHERE rule_class IS NOT NULL AND label IS NOT NULL) AS n_usable,
       count(*) FILTER (WHERE rule_class IS NOT NULL AND label = rule_class) AS n_agree,
       CASE WHEN count(*) FILTER (WHERE rule_class IS NOT NULL AND label IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE rule_class IS NOT NULL AND label = rule_class)
                 / count(*) FILTER (WHERE rule_class IS NOT NULL AND label IS NOT NULL) END AS agreement_rate
FROM j GROUP BY model"""
