"""Reference SQL (DuckDB dialect) for the inventory, backup, audit, commit and
approval jobs, over the history tables registered as views under their names."""

from __future__ import annotations

from tableguard.functions import patterns as P
from tableguard.operators.scripts_sql import STATEMENTS_CTE, WS, lit

PROTECTED = "(table_name IN ('ddl_audit_log', 'ddl_backup_manifest') OR contains(table_name, '_backup_'))"

DECLARED_CTE = f"""
own AS (
  SELECT d.*, lower(trim(d.name, {WS})) AS table_name
  FROM declared_tables d JOIN repositories r USING (repo_id)
  WHERE d.schema IS NULL OR lower(trim(d.schema, {WS})) = lower(r.namespace)),
decl AS (
  SELECT DISTINCT ON (repo_id, table_name) repo_id, table_name, trim(name, {WS}) AS declared_name, pos, columns
  FROM own ORDER BY repo_id, table_name, pos DESC)
"""

LISTING_CTE = """
listed AS (SELECT DISTINCT listing_id, listed_at, catalog, database, table_name FROM live_tables WHERE NOT is_temporary),
heads AS (
  SELECT DISTINCT ON (catalog, database) catalog, database, listing_id
  FROM listed ORDER BY catalog, database, listed_at DESC, listing_id DESC),
latest AS (SELECT l.* FROM listed l JOIN heads h USING (catalog, database, listing_id)),
scopes AS (SELECT repo_id, catalog, lower(namespace) AS database, auto_fix FROM repositories),
live AS (SELECT DISTINCT s.repo_id, lower(trim(l.table_name)) AS table_name FROM scopes s JOIN latest l USING (catalog, database)),
listed_repos AS (SELECT DISTINCT s.repo_id FROM scopes s JOIN listed l USING (catalog, database))
"""

LATEST_DECLARATIONS_SQL = f"WITH {DECLARED_CTE} SELECT repo_id, table_name, declared_name, pos, columns FROM decl"

LATEST_LISTING_SQL = f"WITH {LISTING_CTE} SELECT catalog, database, table_name, listing_id, listed_at FROM latest"

CREATE_STATEMENT_EXPR = (
    "CASE WHEN columns IS NULL OR len(list_filter(columns, lambda c: c.name IS NULL OR c.type IS NULL)) > 0 THEN NULL "
    "ELSE 'CREATE TABLE ' || declared_name || ' (' || "
    "array_to_string(list_transform(columns, lambda c: c.name || ' ' || c.type), ', ') || ')' END"
)

MISSING_TABLES_SQL = f"""WITH {DECLARED_CTE}, {LISTING_CTE}
SELECT d.repo_id, d.table_name, {CREATE_STATEMENT_EXPR} AS create_sql
FROM decl d
WHERE d.repo_id IN (SELECT repo_id FROM listed_repos)
  AND NOT EXISTS (SELECT 1 FROM live l WHERE l.repo_id = d.repo_id AND l.table_name = d.table_name)"""

EXTRA_TABLES_SQL = f"""WITH {DECLARED_CTE}, {LISTING_CTE}
SELECT repo_id, table_name, 'DROP TABLE IF EXISTS ' || table_name AS statement,
       'DRIFT_EXTRA_TABLE' AS action, 'REVIEW_REQUIRED' AS status
FROM live l
WHERE NOT EXISTS (SELECT 1 FROM decl d WHERE d.repo_id = l.repo_id AND d.table_name = l.table_name)
  AND NOT {PROTECTED}"""

RECONCILE_SCHEMA_SQL = f"""WITH {DECLARED_CTE}, {LISTING_CTE}
SELECT d.repo_id, d.table_name, 'MISSING' AS drift, {CREATE_STATEMENT_EXPR} AS statement,
       CASE WHEN s.auto_fix THEN 'AUTO_CREATE' END AS action, CAST(NULL AS VARCHAR) AS status
FROM decl d JOIN scopes s USING (repo_id)
WHERE d.repo_id IN (SELECT repo_id FROM listed_repos)
  AND NOT EXISTS (SELECT 1 FROM live l WHERE l.repo_id = d.repo_id AND l.table_name = d.table_name)
  AND NOT (d.table_name IN ('ddl_audit_log', 'ddl_backup_manifest') OR contains(d.table_name, '_backup_'))
UNION ALL
SELECT repo_id, table_name, 'EXTRA', 'DROP TABLE IF EXISTS ' || table_name, 'DRIFT_EXTRA_TABLE', 'REVIEW_REQUIRED'
FROM live l
WHERE NOT EXISTS (SELECT 1 FROM decl d WHERE d.repo_id = l.repo_id AND d.table_name = l.table_name)
  AND NOT {PROTECTED}"""

DRIFT_HISTORY_SQL = f"""WITH {DECLARED_CTE}, {LISTING_CTE},
rows AS (SELECT l.listing_id, s.repo_id, l.listed_at, lower(trim(l.table_name)) AS table_name
         FROM listed l JOIN scopes s USING (catalog, database)),
per AS (
  SELECT listing_id, repo_id, max(listed_at) AS listed_at, count(DISTINCT table_name) AS n_live,
         count(DISTINCT table_name) FILTER (WHERE table_name IN (SELECT table_name FROM decl d WHERE d.repo_id = rows.repo_id)) AS n_present,
         count(DISTINCT table_name) FILTER (WHERE table_name NOT IN (SELECT table_name FROM decl d WHERE d.repo_id = rows.repo_id)
                                              AND NOT {PROTECTED}) AS n_extra
  FROM rows GROUP BY listing_id, repo_id)
SELECT listing_id, repo_id, listed_at, CAST(n_live AS INTEGER) AS n_live,
       CAST((SELECT count(*) FROM decl d WHERE d.repo_id = per.repo_id) - n_present AS INTEGER) AS n_missing,
       CAST(n_extra AS INTEGER) AS n_extra
FROM per"""

TABLE_LIFECYCLE_SQL = f"""WITH {LISTING_CTE}
SELECT l.catalog, l.database, l.table_name, min(l.listed_at) AS first_seen, max(l.listed_at) AS last_seen,
       CAST(count(DISTINCT l.listing_id) AS INTEGER) AS n_listings,
       bool_or(EXISTS (SELECT 1 FROM latest x WHERE x.catalog = l.catalog AND x.database = l.database
                                                AND x.table_name = l.table_name)) AS in_latest
FROM listed l GROUP BY ALL"""

VALIDATE_DECLARATIONS_SQL = f"""WITH d AS (
  SELECT t.*, lower(trim(t.name, {WS})) AS k, lower(r.namespace) AS ns,
         max(t.pos) OVER (PARTITION BY t.repo_id, lower(trim(t.name, {WS}))) AS last_pos
  FROM declared_tables t LEFT JOIN repositories r USING (repo_id))
SELECT DISTINCT repo_id, pos, problem FROM (
  SELECT repo_id, pos, 'padded_name' AS problem FROM d WHERE name <> trim(name, {WS})
  UNION ALL SELECT repo_id, pos, 'duplicate_name' FROM d WHERE last_pos > pos
  UNION ALL SELECT repo_id, pos, 'null_schema' FROM d WHERE schema IS NULL
  UNION ALL SELECT repo_id, pos, 'foreign_schema' FROM d WHERE schema IS NOT NULL AND lower(trim(schema, {WS})) IS DISTINCT FROM ns
  UNION ALL SELECT repo_id, pos, 'null_columns' FROM d WHERE columns IS NULL
  UNION ALL SELECT repo_id, pos, 'empty_columns' FROM d WHERE len(columns) = 0
  UNION ALL SELECT repo_id, pos, 'null_column_field' FROM d
    WHERE len(list_filter(columns, lambda c: c.name IS NULL OR c.type IS NULL)) > 0)"""

MANIFEST_CTE = """
m AS (SELECT DISTINCT catalog, schema, original_table, backup_table, timestamp, commit_id, stmt_no FROM backup_manifest)
"""

STAMP = "CASE WHEN regexp_matches({c}, '^[0-9]{{8}}_[0-9]{{6}}$') THEN try_strptime({c}, '%Y%m%d_%H%M%S') END"

RESTORE_PLAN_SQL = f"""WITH {MANIFEST_CTE}
SELECT DISTINCT ON (commit_id, lower(original_table)) commit_id, lower(original_table) AS original_table,
       catalog, schema, backup_table, timestamp, stmt_no
FROM m ORDER BY commit_id, lower(original_table), timestamp, backup_table"""

BACKUP_INVENTORY_SQL = f"""WITH {MANIFEST_CTE}
SELECT catalog, lower(schema) AS schema, lower(original_table) AS original_table,
       count(DISTINCT lower(backup_table)) AS n_backups, count(DISTINCT commit_id) AS n_commits,
       min({STAMP.format(c='timestamp')}) AS first_backup, max({STAMP.format(c='timestamp')}) AS last_backup
FROM m GROUP BY ALL"""

BACKUP_RETENTION_CANDIDATES_SQL = f"""WITH {MANIFEST_CTE},
b AS (
  SELECT DISTINCT ON (catalog, lower(schema), lower(backup_table))
         catalog, lower(schema) AS schema, lower(backup_table) AS backup_table, lower(original_table) AS original_table,
         {STAMP.format(c='timestamp')} AS backup_time
  FROM m ORDER BY catalog, lower(schema), lower(backup_table), {STAMP.format(c='timestamp')}, lower(original_table)),
r AS (SELECT *, row_number() OVER (PARTITION BY catalog, schema, original_table
                                   ORDER BY backup_time DESC, backup_table DESC) AS rk FROM b)
SELECT catalog, schema, original_table, backup_table, backup_time,
       CAST(floor(epoch(TIMESTAMP '2026-10-01 00:00:00' - backup_time) / 86400) AS INTEGER) AS age_days
FROM r WHERE rk > 3 AND epoch(TIMESTAMP '2026-10-01 00:00:00' - backup_time) > 30 * 86400"""

PARSE_BACKUP_NAMES_SQL = f"""WITH n AS (
  SELECT DISTINCT table_name FROM live_tables WHERE NOT is_temporary AND contains(table_name, '_backup_')),
p AS (SELECT table_name, regexp_matches(table_name, {lit(P.BACKUP_NAME)}) AS m,
             {STAMP.format(c=f"regexp_extract(table_name, {lit(P.BACKUP_NAME)}, 2)")} AS t FROM n)
SELECT table_name, CASE WHEN m AND t IS NOT NULL THEN regexp_extract(table_name, {lit(P.BACKUP_NAME)}, 1) END AS original,
       CASE WHEN m AND t IS NOT NULL THEN t END AS backup_time, coalesce(m AND t IS NOT NULL, false) AS well_formed
FROM p"""

ORPHAN_BACKUPS_SQL = f"""WITH {LISTING_CTE}
SELECT DISTINCT catalog, database, table_name FROM latest l
WHERE contains(table_name, '_backup_')
  AND NOT EXISTS (SELECT 1 FROM backup_manifest b WHERE b.catalog = l.catalog AND lower(b.schema) = l.database
                                                   AND lower(b.backup_table) = l.table_name)"""

MISSING_BACKUP_TABLES_SQL = f"""WITH {MANIFEST_CTE}, {LISTING_CTE},
hl AS (SELECT DISTINCT catalog, database, listing_id, listed_at FROM latest)
SELECT m.catalog, m.schema, m.original_table, m.backup_table, m.commit_id, m.stmt_no
FROM m JOIN hl ON hl.catalog = m.catalog AND hl.database = lower(m.schema)
WHERE timezone('UTC', hl.listed_at) > {STAMP.format(c='m.timestamp')}
  AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.listing_id = hl.listing_id AND l.catalog = hl.catalog
                  AND l.database = hl.database AND l.table_name = lower(m.backup_table))"""

AUDIT_CTE = f"""
clean AS (
  SELECT DISTINCT event_ts, commit_id, statement, action, upper(trim(status, {WS})) AS status
  FROM ddl_audit_log WHERE commit_id IS NOT NULL AND statement IS NOT NULL AND status IS NOT NULL)
"""

RUN_OUTCOMES_SQL = f"""WITH {AUDIT_CTE}
SELECT commit_id, count(*) FILTER (WHERE status = 'SUCCESS') AS n_success,
       count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE status NOT IN ('SUCCESS', 'FAILED')) AS n_other,
       min(event_ts) AS first_event, max(event_ts) AS last_event,
       CASE WHEN count(*) FILTER (WHERE status = 'FAILED') > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS outcome
FROM clean WHERE action = 'EXECUTE' AND commit_id <> 'reconciliation' GROUP BY commit_id"""

FAILURES = """
fails AS (
  SELECT DISTINCT ON (commit_id) commit_id, event_ts AS failed_at, statement AS failed_statement
  FROM rows WHERE status = 'FAILED' ORDER BY commit_id, event_ts, statement),
alerts AS (
  SELECT f.commit_id, f.failed_at, f.failed_statement,
         (SELECT count(*) FROM rows r WHERE r.commit_id = f.commit_id AND r.status = 'SUCCESS'
                                        AND r.event_ts < f.failed_at) AS n_before
  FROM fails f)
"""

PARTIAL_EXECUTIONS_SQL = f"""WITH {AUDIT_CTE}, {STATEMENTS_CTE},
rows AS (SELECT * FROM clean WHERE action = 'EXECUTE'), {FAILURES},
lengths AS (SELECT f.commit_id, count(s.stmt_no) AS n FROM files f LEFT JOIN statements s USING (script_id) GROUP BY 1)
SELECT a.commit_id, a.failed_at, a.failed_statement, a.n_before, CAST(coalesce(l.n, 0) AS BIGINT) AS n_script_statements
FROM alerts a LEFT JOIN lengths l USING (commit_id)"""

UNPROTECTED_RISKY_CHANGES_SQL = f"""WITH {AUDIT_CTE},
r AS (SELECT commit_id, event_ts, nullif(lower(regexp_extract(statement, {lit(P.RISKY_TABLE)}, 1)), '') AS table_name, statement
      FROM clean WHERE action = 'EXECUTE' AND status = 'SUCCESS' AND regexp_matches(statement, {lit(P.RISKY)}))
SELECT * FROM r WHERE NOT EXISTS (
  SELECT 1 FROM backup_manifest b WHERE b.commit_id = r.commit_id AND lower(b.original_table) = r.table_name)"""

FAILURE_RATE_BY_MONTH_SQL = f"""WITH runs AS ({RUN_OUTCOMES_SQL}),
c AS (SELECT DISTINCT ON (commit_id) commit_id, repo_id FROM git_commits ORDER BY commit_id)
SELECT c.repo_id, CAST(date_trunc('month', timezone('UTC', first_event)) AS DATE) AS month, count(*) AS n_runs,
       count(*) FILTER (WHERE outcome = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE outcome = 'FAILED') / count(*) AS failure_rate
FROM runs JOIN c USING (commit_id) GROUP BY ALL"""

AUDIT_COVERAGE_SQL = f"""WITH {AUDIT_CTE}, {STATEMENTS_CTE},
aud AS (SELECT DISTINCT commit_id, trim(regexp_replace(statement, '[\\s\\x{{85}}\\x{{a0}}\\x{{3000}}]+', ' ', 'g'), {WS}) AS t
        FROM clean WHERE action = 'EXECUTE'),
exp AS (SELECT commit_id, trim(regexp_replace(statement, '[\\s\\x{{85}}\\x{{a0}}\\x{{3000}}]+', ' ', 'g'), {WS}) AS t FROM statements),
ne AS (SELECT commit_id, count(*) AS n_expected FROM exp GROUP BY 1),
na AS (SELECT commit_id, count(*) AS n_audited,
              count(*) FILTER (WHERE EXISTS (SELECT 1 FROM exp e WHERE e.commit_id = aud.commit_id AND e.t = aud.t)) AS n_matched
       FROM aud GROUP BY 1)
SELECT commit_id, n_expected, n_audited, n_matched, n_audited - n_matched AS n_unmatched FROM na JOIN ne USING (commit_id)"""

FLAG_REVERTS_SQL = f"""SELECT DISTINCT commit_id, coalesce(starts_with(trim(message, {WS}), 'Revert "'), false) AS is_revert
FROM git_commits"""

COMMIT_DEPTH_SQL = """WITH RECURSIVE c AS (SELECT DISTINCT ON (commit_id) commit_id, repo_id, parent_id FROM git_commits ORDER BY commit_id),
p AS (SELECT c.commit_id, c.repo_id, CASE WHEN x.commit_id IS NOT NULL THEN c.parent_id END AS parent
      FROM c LEFT JOIN c x ON x.commit_id = c.parent_id),
walk(commit_id, repo_id, cur, depth) AS (
  SELECT commit_id, repo_id, commit_id, 0 FROM p
  UNION ALL
  SELECT w.commit_id, w.repo_id, p.parent, w.depth + 1 FROM walk w JOIN p ON p.commit_id = w.cur WHERE p.parent IS NOT NULL)
SELECT DISTINCT ON (commit_id) commit_id, repo_id, CAST(depth AS BIGINT) AS depth, cur AS root_id
FROM walk ORDER BY commit_id, depth DESC"""

APPROVAL_TIMEOUTS_SQL = """SELECT approval_id, script_id, timezone('UTC', requested_at) AS requested_at,
       CASE WHEN decided_at IS NULL THEN 'undecided' ELSE 'late' END AS kind,
       CASE WHEN decided_at IS NOT NULL THEN (epoch_us(decided_at) - epoch_us(requested_at)) / 60000000.0 END AS minutes_waited
FROM approvals
WHERE decided_at IS NULL OR (epoch_us(decided_at) - epoch_us(requested_at)) / 60000000.0 > 1440"""
