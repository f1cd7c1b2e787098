-- Per repository and month: contributions, active and first-time contributors.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
c AS (
  SELECT repo_id, user_id, CAST(date_trunc('month', CAST(timezone('UTC', occurred_at) AS DATE)) AS DATE) AS month
  FROM first_delivery WHERE occurred_at IS NOT NULL AND repo_id IS NOT NULL
),
firsts AS (SELECT repo_id, user_id, min(month) AS first_month FROM c GROUP BY ALL)
SELECT c.repo_id, c.month, CAST(count(*) AS BIGINT) AS contributions,
       CAST(count(DISTINCT c.user_id) AS BIGINT) AS active_contributors,
       CAST(count(DISTINCT c.user_id) FILTER (WHERE f.first_month = c.month) AS BIGINT) AS new_contributors
FROM c JOIN firsts f USING (repo_id, user_id)
GROUP BY c.repo_id, c.month
