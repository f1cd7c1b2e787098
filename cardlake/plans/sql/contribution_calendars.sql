-- Contributions per day of 2025 as weeks from Sunday to Saturday, null outside the year.
WITH first_delivery AS (
  SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
                            FROM contribution_log) d
  WHERE rn = 1
),
daily AS (
  SELECT user_id, CAST(timezone('UTC', occurred_at) AS DATE) AS day, count(*) AS n FROM first_delivery GROUP BY ALL
),
grid AS (
  SELECT CAST(d AS DATE) AS day, year(d) = 2025 AS inside
  FROM generate_series(TIMESTAMP '2024-12-29', TIMESTAMP '2026-01-03', INTERVAL 1 DAY) g(d)
),
cells AS (
  SELECT a.account_id, a.login, g.day, CASE WHEN g.inside THEN coalesce(d.n, 0) END AS n
  FROM accounts a CROSS JOIN grid g LEFT JOIN daily d ON d.user_id = a.account_id AND d.day = g.day
),
by_week AS (
  SELECT account_id, login, day - CAST(dayofweek(day) AS INTEGER) AS week, list(n ORDER BY day) AS days,
         sum(n) AS total, count(*) FILTER (WHERE n > 0) AS active
  FROM cells GROUP BY ALL
)
SELECT account_id, login, list(days ORDER BY week) AS weeks, CAST(sum(total) AS BIGINT) AS total_contributions,
       CAST(sum(active) AS BIGINT) AS active_days
FROM by_week GROUP BY account_id, login
