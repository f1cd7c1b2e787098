-- Per user, sessions of contributions separated by gaps of 30 minutes or more.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
e AS (
  SELECT user_id, repo_id, occurred_at,
         CASE WHEN k IN ('COMMIT', 'PULL_REQUEST', 'ISSUE', 'PULL_REQUEST_REVIEW', 'REPOSITORY', 'DISCUSSION') THEN k ELSE 'OTHER' END AS kind,
         lag(occurred_at) OVER (PARTITION BY user_id ORDER BY occurred_at) AS prev
  FROM first_delivery WHERE occurred_at IS NOT NULL
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR occurred_at - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY occurred_at ROWS UNBOUNDED PRECEDING) AS sid
  FROM e
)
SELECT user_id, min(occurred_at) AS session_start, max(occurred_at) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS contributions, CAST(count(DISTINCT repo_id) AS BIGINT) AS repositories,
       list_sort(list_distinct(list(kind))) AS kinds
FROM s GROUP BY user_id, sid
