"""Reference SQL (DuckDB dialect) for the executor's journal and for column drift."""

from __future__ import annotations

from tableguard.functions import patterns as P
from tableguard.operators.inventory_sql import LATEST_DECLARATIONS_SQL, LATEST_LISTING_SQL
from tableguard.operators.scripts_sql import STATEMENTS_CTE, WS, lit

STALLED_RUNS_SQL = f"""WITH e AS (
  SELECT DISTINCT script_id, event_ts, stmt_no, lower(trim(event, {WS})) AS event FROM run_events
  WHERE lower(trim(event, {WS})) IN ('started', 'finished', 'failed')),
gaps AS (
  SELECT *, coalesce(epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY script_id ORDER BY event_ts)) > 900000000, true) AS begins FROM e),
attempts AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY script_id ORDER BY event_ts RANGE UNBOUNDED PRECEDING) AS attempt FROM gaps),
ends AS (SELECT *, max(event_ts) OVER (PARTITION BY script_id, attempt) AS last FROM attempts)
SELECT script_id, min(event_ts) AS started_at, max(event_ts) AS stalled_at, min(stmt_no) FILTER (event_ts = last) AS stmt_no,
       count(*) FILTER (event = 'finished') AS n_finished
FROM ends GROUP BY script_id, attempt HAVING bool_and(event = 'started') FILTER (event_ts = last)"""

WRITES = [P.RISKY_TABLE, P.WRITTEN_TABLE]

REPEATED_INSERTS_SQL = f"""WITH {STATEMENTS_CTE},
done AS (
  SELECT DISTINCT s.script_id, s.stmt_no, s.repo_id, e.event_ts, regexp_matches(statement, '(?i)^INSERT\\s+INTO\\b') AS inserts,
         regexp_matches(statement, '(?i)^(TRUNCATE|DROP\\s+TABLE|CREATE\\s+OR\\s+REPLACE\\s+TABLE|INSERT\\s+OVERWRITE)\\b') AS wipes,
         coalesce({", ".join(f"nullif(regexp_extract(lower(statement), {lit(p)}, 1), '')" for p in WRITES)}) AS table_name
  FROM statements s JOIN run_events e ON e.script_id = s.script_id AND e.stmt_no = s.stmt_no AND lower(trim(event, {WS})) = 'finished')
SELECT script_id, stmt_no, repo_id, table_name, count(*) AS n_applied, min(event_ts) AS first_at, max(event_ts) AS last_at
FROM done d WHERE inserts AND table_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM done w WHERE w.wipes AND w.repo_id = d.repo_id AND w.table_name = d.table_name AND w.event_ts >= d.event_ts)
GROUP BY ALL HAVING count(*) > 1"""

COLUMN_DRIFT_SQL = f"""WITH decl AS ({LATEST_DECLARATIONS_SQL}), latest AS ({LATEST_LISTING_SQL}),
d AS (SELECT repo_id, table_name, unnest(columns) AS c, unnest(generate_series(1, len(columns))) AS pos FROM decl),
l AS (
  SELECT r.repo_id, lower(trim(t.table_name, {WS})) AS table_name, v.column_name AS name, v.data_type AS type, v.pos
  FROM repositories r JOIN latest t ON t.catalog = r.catalog AND t.database = lower(r.namespace)
  JOIN live_columns v ON v.listing_id = t.listing_id AND v.table_name = t.table_name),
both_sides AS (
  SELECT repo_id, table_name, true AS declared, lower(trim(c.name, {WS})) AS name, c.type AS type, pos FROM d
  UNION ALL SELECT repo_id, table_name, false, lower(trim(name, {WS})), type, pos FROM l),
firsts AS (
  SELECT DISTINCT ON (repo_id, table_name, declared, name) repo_id, table_name, declared, name, lower(regexp_replace(type, '\\s', '', 'g')) AS type
  FROM both_sides WHERE name IS NOT NULL ORDER BY repo_id, table_name, declared, name, pos),
joined AS (
  SELECT repo_id, table_name, name, count(*) FILTER (declared) AS nd, count(*) FILTER (NOT declared) AS nl,
         max(type) FILTER (declared) AS declared_type, max(type) FILTER (NOT declared) AS live_type
  FROM firsts WHERE (repo_id, table_name) IN (SELECT (repo_id, table_name) FROM d) AND (repo_id, table_name) IN (SELECT (repo_id, table_name) FROM l)
  GROUP BY ALL)
SELECT repo_id, table_name, name AS column_name, CASE WHEN nl = 0 THEN 'MISSING' WHEN nd = 0 THEN 'EXTRA' ELSE 'TYPE' END AS drift, declared_type, live_type
FROM joined WHERE nl = 0 OR nd = 0 OR declared_type <> live_type"""
