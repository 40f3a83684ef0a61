"""Reference SQL (DuckDB dialect) for the reports on backups and approvals."""

from tableguard.operators.inventory_sql import LATEST_LISTING_SQL

RESTORE_DRILLS_SQL = f"""
WITH latest AS ({LATEST_LISTING_SQL}),
backups AS (
  SELECT commit_id, catalog, lower(schema) AS db, lower(backup_table) AS backup, min(timestamp) AS stamp
  FROM backup_manifest GROUP BY ALL
),
judged AS (
  SELECT b.commit_id,
    coalesce((SELECT max(l.listed_at) FROM latest l WHERE l.catalog = b.catalog AND l.database = b.db)
      > strptime(b.stamp || '+00', '%Y%m%d_%H%M%S%z'), false) AS checked,
    EXISTS (SELECT 1 FROM latest l WHERE l.catalog = b.catalog AND l.database = b.db AND lower(l.table_name) = b.backup) AS listed
  FROM backups b
)
SELECT commit_id, count(*) AS n_backups, count(*) FILTER (checked) AS n_checked,
  count(*) FILTER (checked AND listed) AS n_restorable,
  CASE WHEN bool_or(checked AND NOT listed) THEN false WHEN bool_and(checked) THEN true END AS passed
FROM judged GROUP BY commit_id
"""

BACKUP_STORAGE_BY_REPO_SQL = """
WITH backups AS (
  SELECT c.repo_id, m.catalog, lower(m.schema) AS db, lower(m.backup_table) AS backup, min(m.timestamp) AS stamp
  FROM backup_manifest m LEFT JOIN (SELECT DISTINCT commit_id, repo_id FROM git_commits) c USING (commit_id)
  GROUP BY ALL
),
measured AS (
  SELECT catalog, lower(schema) AS db, lower(backup_table) AS backup,
    (list(n_rows ORDER BY measured_at DESC, n_rows DESC) FILTER (n_rows IS NOT NULL))[1] AS n_rows,
    (list(size_bytes ORDER BY measured_at DESC, size_bytes DESC) FILTER (size_bytes IS NOT NULL))[1] AS size_bytes
  FROM backup_sizes GROUP BY ALL
)
SELECT repo_id, CAST(date_trunc('month', strptime(stamp, '%Y%m%d_%H%M%S')) AS DATE) AS month,
  count(*) AS n_backups, count(n_rows) AS n_measured,
  CAST(sum(n_rows) AS BIGINT) AS total_rows, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM backups LEFT JOIN measured USING (catalog, db, backup) GROUP BY ALL
"""

APPROVAL_LOAD_BY_WEEK_SQL = """
WITH received AS (
  SELECT DISTINCT approval_id, lower(trim(approver)) AS approver FROM approval_assignments WHERE trim(approver) <> ''
)
SELECT r.approver, CAST(date_trunc('week', a.requested_at AT TIME ZONE 'UTC') AS DATE) AS week,
  count(*) AS n_requests,
  count(*) FILTER (a.decided_at <= a.requested_at + INTERVAL 1440 MINUTE) AS n_in_time,
  count(*) FILTER ((a.decided_at <= a.requested_at + INTERVAL 1440 MINUTE) IS NOT TRUE) AS n_timed_out
FROM received r JOIN approvals a USING (approval_id) GROUP BY ALL
"""
