-- Contributions and users by month and kind with subtotals and a grand total.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
c AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', occurred_at) AS DATE)) AS DATE) AS month,
         CASE WHEN k IN ('COMMIT', 'PULL_REQUEST', 'ISSUE', 'PULL_REQUEST_REVIEW', 'REPOSITORY', 'DISCUSSION') THEN k ELSE 'OTHER' END AS kind,
         user_id
  FROM first_delivery WHERE occurred_at IS NOT NULL
)
SELECT month, kind, CAST(CASE grouping(month, kind) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS is_total, CAST(count(*) AS BIGINT) AS contributions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM c GROUP BY ROLLUP (month, kind)
