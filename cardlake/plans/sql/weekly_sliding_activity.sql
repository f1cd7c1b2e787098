-- Per user, contributions and active days in 7-day windows sliding by one day.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
d AS (
  SELECT user_id, CAST(timezone('UTC', occurred_at) AS DATE) AS day, count(*) AS n
  FROM first_delivery WHERE occurred_at IS NOT NULL GROUP BY ALL
),
w AS (SELECT user_id, n, CAST(day - INTERVAL (o) DAY AS DATE) AS ws FROM d, range(0, 7) t(o))
SELECT user_id, timezone('UTC', CAST(ws AS TIMESTAMP)) AS window_start,
       timezone('UTC', CAST(ws AS TIMESTAMP) + INTERVAL 7 DAY) AS window_end,
       CAST(sum(n) AS BIGINT) AS contributions, CAST(count(*) AS BIGINT) AS active_days
FROM w GROUP BY user_id, ws
