-- Per month, each account type's contributions and share.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
c AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', occurred_at) AS DATE)) AS DATE) AS month,
         coalesce(a.account_type, 'NONE') AS account_type
  FROM first_delivery f LEFT JOIN accounts a ON a.account_id = f.user_id
  WHERE f.occurred_at IS NOT NULL
),
g AS (SELECT month, account_type, count(*) AS n FROM c GROUP BY ALL)
SELECT month, account_type, CAST(n AS BIGINT) AS contributions, n / sum(n) OVER (PARTITION BY month) AS share FROM g
