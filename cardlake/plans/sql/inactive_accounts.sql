-- Accounts without a counted contribution in 2025, with their last activity before it.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
u AS (
  SELECT user_id,
         count(*) FILTER (WHERE occurred_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') AS n,
         max(occurred_at) FILTER (WHERE occurred_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS last_active_at
  FROM first_delivery WHERE occurred_at IS NOT NULL GROUP BY user_id
)
SELECT a.account_id, a.login, a.account_type, u.last_active_at
FROM accounts a LEFT JOIN u ON u.user_id = a.account_id
WHERE coalesce(u.n, 0) = 0
