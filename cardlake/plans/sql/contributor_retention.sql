-- Monthly first-contribution cohorts and their activity in later months.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
um AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(timezone('UTC', occurred_at) AS DATE)) AS DATE) AS month
  FROM first_delivery WHERE occurred_at IS NOT NULL
),
f AS (SELECT user_id, min(month) AS first_month FROM um GROUP BY user_id),
s AS (SELECT first_month, count(*) AS cohort_users FROM f GROUP BY first_month),
a AS (SELECT f.first_month, um.month, count(*) AS active_users FROM um JOIN f USING (user_id) GROUP BY ALL)
SELECT a.first_month, a.month, CAST(datediff('month', a.first_month, a.month) AS INTEGER) AS months_since,
       CAST(s.cohort_users AS BIGINT) AS cohort_users, CAST(a.active_users AS BIGINT) AS active_users,
       a.active_users / s.cohort_users AS retention
FROM a JOIN s USING (first_month)
