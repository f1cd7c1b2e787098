-- Accounts and stars per account type and power-of-ten bucket of capped star totals.
WITH s AS (
  SELECT owner_id, sum(coalesce(stargazer_count, 0)) AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY repo_id) AS rn FROM repositories WHERE owner_id IS NOT NULL) r
  WHERE rn <= 100 GROUP BY owner_id
), t AS (
  SELECT a.account_type, CAST(coalesce(s.t, 0) AS BIGINT) AS t FROM accounts a LEFT JOIN s ON s.owner_id = a.account_id
)
SELECT account_type,
       CAST(CASE WHEN t = 0 THEN 0 WHEN t < 0 THEN -1 ELSE length(CAST(t AS VARCHAR)) END AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS accounts, CAST(sum(t) AS BIGINT) AS stars
FROM t GROUP BY ALL
