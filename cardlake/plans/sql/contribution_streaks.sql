-- Per user: active days in 2025, longest consecutive run and its start, current streak.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
d AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', occurred_at) AS DATE) AS day
  FROM first_delivery WHERE occurred_at IS NOT NULL
),
p AS (SELECT * FROM d WHERE day >= DATE '2025-01-01' AND day < DATE '2026-01-01'),
g AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM p),
runs AS (SELECT user_id, min(day) AS run_start, max(day) AS run_end, count(*) AS len FROM g GROUP BY user_id, grp)
SELECT user_id, CAST(sum(len) AS BIGINT) AS active_days, CAST(max(len) AS BIGINT) AS longest,
       arg_min(run_start, (-len, run_start)) AS longest_start,
       CAST(coalesce(max(len) FILTER (WHERE run_end = DATE '2025-12-31'), 0) AS BIGINT) AS current
FROM runs GROUP BY user_id
