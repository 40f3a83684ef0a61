"""Reference SQL (DuckDB dialect) for recovery, the order of runs, the gate at run time, and broken views."""

from __future__ import annotations

from tableguard.functions import patterns as P
from tableguard.operators.inventory_sql import AUDIT_CTE, RUN_OUTCOMES_SQL
from tableguard.operators.scripts_sql import CLASSIFIED_CTE, STATEMENTS_CTE, WS, lit

STAMP = "try_strptime(timestamp || '+00', '%Y%m%d_%H%M%S%z')"
COMMITS_CTE = "c AS (SELECT DISTINCT commit_id, repo_id, parent_id, committed_at FROM git_commits)"
COLLAPSED = f"trim(regexp_replace(statement, '[\\s\\x{{85}}\\x{{a0}}\\x{{3000}}]+', ' ', 'g'), {WS})"

POINT_IN_TIME_RECOVERY_SQL = f"""WITH {AUDIT_CTE}, {COMMITS_CTE},
b AS (
  SELECT DISTINCT ON (repo_id, table_name) repo_id, lower(original_table) AS table_name, {STAMP} AS taken, backup_table
  FROM backup_manifest JOIN c USING (commit_id) WHERE {STAMP} <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
  ORDER BY repo_id, table_name, taken DESC, backup_table DESC),
named AS (
  SELECT *, coalesce(nullif(regexp_extract(lower(statement), {lit(P.CHANGED_TABLE)}, 1), ''),
                     nullif(regexp_extract(lower(statement), {lit(P.WRITTEN_TABLE)}, 1), '')) AS table_name
  FROM clean WHERE action = 'EXECUTE' AND status = 'SUCCESS' AND event_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
SELECT repo_id, table_name, 0 AS step, taken AS "at", backup_table, NULL AS statement FROM b
UNION ALL
SELECT b.repo_id, b.table_name,
       row_number() OVER (PARTITION BY b.repo_id, b.table_name ORDER BY event_ts, n.commit_id, statement) AS step,
       event_ts, NULL, statement
FROM named n JOIN c USING (commit_id) JOIN b ON b.repo_id = c.repo_id AND b.table_name = n.table_name AND event_ts >= b.taken"""

UNAPPROVED_EXECUTIONS_SQL = f"""WITH {CLASSIFIED_CTE}, {AUDIT_CTE},
ran AS (SELECT commit_id, {COLLAPSED} AS text, min(event_ts) AS ran_at FROM clean
        WHERE action = 'EXECUTE' AND status = 'SUCCESS' GROUP BY ALL),
runs AS (
  SELECT s.script_id, s.commit_id, min(ran_at) AS first_run_at, count(*) AS n_run
  FROM (SELECT *, {COLLAPSED} AS text FROM statements) s
  JOIN classified k ON k.script_id = s.script_id AND k.stmt_no = s.stmt_no AND k.classification = 'irreversible'
  JOIN ran ON ran.commit_id = s.commit_id AND ran.text = s.text GROUP BY ALL),
gate AS (
  SELECT r.*, (SELECT CASE WHEN decided_at > first_run_at OR decided_at IS NULL OR decided_at > requested_at + INTERVAL 24 HOURS THEN 'TIMED_OUT'
                           WHEN lower(trim(decision, {WS})) = 'approved' THEN 'APPROVED' ELSE 'REJECTED' END
               FROM approvals a WHERE a.script_id = r.script_id AND requested_at <= first_run_at
               ORDER BY requested_at DESC, approval_id DESC LIMIT 1) AS status
  FROM runs r)
SELECT script_id, commit_id, first_run_at, n_run, coalesce(status, 'NOT_REQUESTED') AS gate_at_run
FROM gate WHERE coalesce(status, '') <> 'APPROVED'"""

OUT_OF_ORDER_RUNS_SQL = f"""WITH RECURSIVE {COMMITS_CTE}, runs AS ({RUN_OUTCOMES_SQL}),
above AS (
  SELECT r.commit_id, p.commit_id AS ancestor, p.parent_id FROM runs r JOIN c USING (commit_id) JOIN c p ON p.commit_id = c.parent_id
  UNION ALL SELECT a.commit_id, p.commit_id, p.parent_id FROM above a JOIN c p ON p.commit_id = a.parent_id),
last AS (
  SELECT DISTINCT ON (a.commit_id) a.commit_id, ancestor, last_event FROM above a JOIN runs r ON r.commit_id = a.ancestor
  ORDER BY a.commit_id, last_event DESC, ancestor DESC)
SELECT r.commit_id, c.repo_id, r.first_event, l.ancestor AS blocking_commit_id, l.last_event AS blocking_last_event
FROM runs r JOIN c USING (commit_id) JOIN last l USING (commit_id) WHERE r.first_event < l.last_event"""

NAME = "([^\\s;,()]+)"
MADE = lit("(?i)^CREATE\\s+(?:OR\\s+REPLACE\\s+)?(?:TABLE|VIEW)\\s+(?:IF\\s+NOT\\s+EXISTS\\s+)?" + NAME)
DROPPED = lit("(?i)^DROP\\s+(?:TABLE|VIEW)\\s+(?:IF\\s+EXISTS\\s+)?" + NAME)
RENAMED = lit("(?i)^ALTER\\s+TABLE\\s+" + NAME + "\\s+RENAME\\s+TO\\s+" + NAME)

BROKEN_VIEWS_SQL = f"""WITH RECURSIVE {STATEMENTS_CTE}, {COMMITS_CTE},
events AS (
  SELECT *, regexp_extract(statement, {MADE}, 1) AS name, 0 AS o,
         CASE WHEN regexp_matches(statement, '(?i)^CREATE\\s+(OR\\s+REPLACE\\s+)?VIEW') THEN 'view' ELSE 'table' END AS state
  FROM statements WHERE regexp_matches(statement, {MADE})
  UNION ALL SELECT *, regexp_extract(statement, {DROPPED}, 1), 0, 'gone' FROM statements WHERE regexp_matches(statement, {DROPPED})
  UNION ALL SELECT *, regexp_extract(statement, {RENAMED}, 1), 0, 'gone' FROM statements WHERE regexp_matches(statement, {RENAMED})
  UNION ALL SELECT *, regexp_extract(statement, {RENAMED}, 2), 1, 'table' FROM statements WHERE regexp_matches(statement, {RENAMED})),
last AS (
  SELECT DISTINCT ON (repo, name) c.repo_id AS repo, lower(replace(name, '`', '')) AS name, state, statement
  FROM events e JOIN c USING (commit_id) ORDER BY repo, 2, committed_at DESC, script_id DESC, stmt_no DESC, o DESC),
reads AS (
  SELECT DISTINCT repo, name, lower(replace(unnest(regexp_extract_all(
    regexp_replace(statement, '''[^'']*''', '''''', 'g'), '(?i)\\b(?:FROM|JOIN)\\s+{NAME}', 1)), '`', '')) AS source
  FROM last WHERE state = 'view'),
broken AS (
  SELECT r.repo, r.name FROM reads r JOIN last l ON l.repo = r.repo AND l.name = r.source AND l.state = 'gone'
  UNION SELECT r.repo, r.name FROM reads r JOIN broken b ON b.repo = r.repo AND b.name = r.source)
SELECT r.repo AS repo_id, r.name AS view_name, source AS source_name,
       CASE WHEN l.state = 'gone' THEN 'gone' ELSE 'broken' END AS source_state
FROM reads r LEFT JOIN last l ON l.repo = r.repo AND l.name = r.source
WHERE l.state = 'gone' OR (r.repo, r.source) IN (SELECT (repo, name) FROM broken)"""

THIN_BACKUPS_SQL = f"""WITH RECURSIVE b AS (
  SELECT catalog, lower(schema) AS schema, lower(original_table) AS original_table, lower(backup_table) AS backup_table,
         min({STAMP}) AS backup_time
  FROM backup_manifest GROUP BY ALL HAVING backup_time IS NOT NULL),
kept AS (
  SELECT catalog, schema, original_table, min(backup_time) AS t FROM b GROUP BY ALL
  UNION ALL
  SELECT k.catalog, k.schema, k.original_table, (
    SELECT coalesce(max(backup_time) FILTER (epoch_us(backup_time) <= epoch_us(k.t) + 2592000000000), min(backup_time)) FROM b
    WHERE b.catalog = k.catalog AND b.schema = k.schema AND b.original_table = k.original_table AND backup_time > k.t) AS t
  FROM kept k WHERE k.t IS NOT NULL)
SELECT b.*, k.t IS NOT NULL AND backup_table = max(backup_table) OVER (PARTITION BY b.catalog, b.schema, b.original_table, backup_time) AS keep
FROM b LEFT JOIN kept k ON k.catalog = b.catalog AND k.schema = b.schema AND k.original_table = b.original_table AND k.t = b.backup_time"""
