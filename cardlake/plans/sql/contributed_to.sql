-- Per user with a counted contribution in 2025: contributed_to.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
)
SELECT user_id, CAST(count(DISTINCT repo_id) FILTER (WHERE k IN ('COMMIT', 'ISSUE', 'PULL_REQUEST')) AS BIGINT) AS contributed_to
FROM first_delivery WHERE occurred_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY user_id
