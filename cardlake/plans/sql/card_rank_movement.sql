-- Each cohort member's contribution rank (ties share a rank) in a report period and in
-- the period of the same length that ends where it starts.
WITH first_delivery AS (
  SELECT contribution_id, user_id, occurred_at
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
members AS (
  SELECT DISTINCT m.cohort, a.account_id, a.login
  FROM cohort_members m JOIN accounts a ON a.login = trim(m.login, ' ' || chr(9) || chr(10) || chr(13))
  WHERE m.login IS NOT NULL
),
act AS (
  SELECT p.period_id, f.user_id, count(*) AS t
  FROM first_delivery f JOIN report_periods p ON f.occurred_at >= p.start_at AND f.occurred_at < p.end_at
  GROUP BY ALL
),
ranked AS (
  SELECT m.cohort, p.period_id, p.label, m.account_id, m.login, CAST(coalesce(a.t, 0) AS BIGINT) AS total,
         rank() OVER (PARTITION BY m.cohort, p.period_id ORDER BY coalesce(a.t, 0) DESC) AS r
  FROM members m CROSS JOIN report_periods p
  LEFT JOIN act a ON a.user_id = m.account_id AND a.period_id = p.period_id
),
steps AS (
  SELECT cur.period_id, prev.period_id AS previous_period_id
  FROM report_periods cur JOIN report_periods prev
    ON prev.end_at = cur.start_at
   AND date_diff('month', prev.start_at, prev.end_at) = date_diff('month', cur.start_at, cur.end_at)
)
SELECT c.cohort, c.period_id, c.label, s.previous_period_id, p.label AS previous_label, c.account_id, c.login,
       c.total AS total_contributions, p.total AS previous_total, CAST(c.r AS BIGINT) AS rank,
       CAST(p.r AS BIGINT) AS previous_rank, CAST(p.r - c.r AS BIGINT) AS rank_change
FROM ranked c JOIN steps s ON s.period_id = c.period_id
JOIN ranked p ON p.cohort = c.cohort AND p.account_id = c.account_id AND p.period_id = s.previous_period_id
