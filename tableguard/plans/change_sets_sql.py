"""Reference SQL (DuckDB dialect) for the gate, routing and revert-matching jobs."""

from __future__ import annotations

from tableguard.operators.scripts_sql import CLASSIFIED_CTE, WS

GATE_CTE = CLASSIFIED_CTE + """,
need AS (SELECT DISTINCT script_id FROM classified WHERE classification = 'irreversible'),
reqs AS (SELECT a.* FROM approvals a JOIN need USING (script_id)),
deciding AS (SELECT DISTINCT ON (script_id) * FROM reqs ORDER BY script_id, requested_at DESC, approval_id DESC),
gate AS (
  SELECT n.script_id, CAST((SELECT count(*) FROM reqs r WHERE r.script_id = n.script_id) AS INTEGER) AS n_requests,
         CASE WHEN d.script_id IS NULL THEN 'NOT_REQUESTED'
              WHEN d.decided_at IS NULL OR (epoch_us(d.decided_at) - epoch_us(d.requested_at)) / 60000000.0 > 1440
                THEN 'TIMED_OUT'
              WHEN lower(trim(d.decision, {ws})) = 'approved' THEN 'APPROVED'
              ELSE 'REJECTED' END AS gate_status
  FROM need n LEFT JOIN deciding d USING (script_id))
""".format(ws=WS)

APPROVAL_GATE_SQL = f"WITH {GATE_CTE} SELECT script_id, n_requests, gate_status, gate_status = 'APPROVED' AS approved FROM gate"

ROUTE_CHANGES_SQL = f"""WITH {GATE_CTE},
commits AS (SELECT DISTINCT ON (commit_id) commit_id, message FROM git_commits ORDER BY commit_id),
amb AS (SELECT script_id, bool_or(ambiguous) AS ambiguous FROM statements GROUP BY script_id)
SELECT f.script_id,
       CASE WHEN coalesce(starts_with(trim(c.message, {WS}), 'Revert "'), false) THEN 'RESTORE'
            WHEN coalesce(a.ambiguous, false) THEN 'REJECT'
            WHEN f.script_id IN (SELECT script_id FROM need) AND coalesce(g.gate_status, '') <> 'APPROVED'
              THEN 'AWAIT_APPROVAL'
            ELSE 'EXECUTE' END AS route
FROM files f LEFT JOIN commits c USING (commit_id) LEFT JOIN amb a USING (script_id) LEFT JOIN gate g USING (script_id)"""

REVERT_PAIRS_SQL = f"""WITH c AS (
  SELECT DISTINCT ON (commit_id) commit_id, repo_id, message, committed_at,
         trim(regexp_split_to_array(message, '\\r\\n|\\r|\\n')[1], {WS}) AS first_line
  FROM git_commits ORDER BY commit_id),
rv AS (
  SELECT *, list_filter(list_transform(regexp_split_to_array(message, '\\r\\n|\\r|\\n'), lambda l: trim(l, {WS})),
                        lambda l: regexp_matches(l, '^This reverts commit [0-9a-fA-F]{{40}}\\.$'))[1] AS body_line,
         CASE WHEN regexp_matches(trim(regexp_split_to_array(trim(message, {WS}), '\\r\\n|\\r|\\n')[1], {WS}), '(?s)^Revert "(.*)"')
              THEN regexp_extract(trim(regexp_split_to_array(trim(message, {WS}), '\\r\\n|\\r|\\n')[1], {WS}), '(?s)^Revert "(.*)"', 1)
         END AS subject
  FROM c WHERE coalesce(starts_with(trim(message, {WS}), 'Revert "'), false)),
m AS (
  SELECT rv.commit_id, rv.repo_id,
         CASE WHEN body_line IS NOT NULL THEN regexp_extract(body_line, '([0-9a-fA-F]{{40}})', 1)
              ELSE (SELECT x.commit_id FROM c x WHERE x.repo_id = rv.repo_id AND x.committed_at < rv.committed_at
                    AND x.first_line = rv.subject ORDER BY x.committed_at DESC, x.commit_id DESC LIMIT 1) END AS reverted_commit_id,
         body_line IS NOT NULL AS by_body
  FROM rv)
SELECT commit_id, repo_id, reverted_commit_id,
       CASE WHEN by_body THEN 'body' WHEN reverted_commit_id IS NOT NULL THEN 'subject' END AS matched_by,
       reverted_commit_id IN (SELECT commit_id FROM c) AND reverted_commit_id IS NOT NULL AS found
FROM m"""
