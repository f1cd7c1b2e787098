-- Top ten members of every cohort by 2025 contributions, ties by login.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
tot AS (SELECT user_id, count(*) AS n FROM first_delivery WHERE occurred_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY user_id),
members AS (
  SELECT DISTINCT m.cohort, a.account_id, a.login
  FROM cohort_members m JOIN accounts a ON a.login = trim(m.login, ' ' || chr(9) || chr(10) || chr(13))
  WHERE m.login IS NOT NULL
),
ranked AS (
  SELECT m.cohort, m.account_id, m.login, CAST(coalesce(t.n, 0) AS BIGINT) AS total_contributions,
         CAST(row_number() OVER (PARTITION BY m.cohort ORDER BY coalesce(t.n, 0) DESC, m.login COLLATE "C") AS INTEGER) AS rank
  FROM members m LEFT JOIN tot t ON t.user_id = m.account_id
)
SELECT cohort, rank, account_id, login, total_contributions FROM ranked WHERE rank <= 10
