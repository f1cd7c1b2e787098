-- Sums of the six metrics over period cards by (period, account type), by period and overall.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, occurred_at, upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn FROM contribution_log) d
  WHERE rn = 1
),
act AS (
  SELECT p.period_id, f.user_id,
         count(*) FILTER (WHERE k = 'COMMIT') AS c, count(*) FILTER (WHERE k = 'PULL_REQUEST') AS pr,
         count(*) FILTER (WHERE k = 'ISSUE') AS i,
         count(DISTINCT repo_id) FILTER (WHERE k IN ('COMMIT', 'ISSUE', 'PULL_REQUEST')) AS r, count(*) AS t
  FROM first_delivery f JOIN report_periods p ON f.occurred_at >= p.start_at AND f.occurred_at < p.end_at
  GROUP BY ALL
),
stars AS (
  SELECT owner_id, sum(coalesce(stargazer_count, 0)) AS s
  FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY repo_id) AS rn FROM repositories WHERE owner_id IS NOT NULL) x
  WHERE rn <= 100 GROUP BY owner_id
),
cards AS (
  SELECT p.period_id, a.account_type, coalesce(s.s, 0) AS s, coalesce(t.c, 0) AS c, coalesce(t.pr, 0) AS pr,
         coalesce(t.i, 0) AS i, coalesce(t.r, 0) AS r, coalesce(t.t, 0) AS t
  FROM accounts a CROSS JOIN report_periods p
  LEFT JOIN stars s ON s.owner_id = a.account_id
  LEFT JOIN act t ON t.user_id = a.account_id AND t.period_id = p.period_id
)
SELECT period_id, account_type,
       CAST(CASE grouping(period_id, account_type) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS accounts, CAST(sum(s) AS BIGINT) AS sum_stars, CAST(sum(c) AS BIGINT) AS sum_commits,
       CAST(sum(pr) AS BIGINT) AS sum_prs, CAST(sum(i) AS BIGINT) AS sum_issues, CAST(sum(r) AS BIGINT) AS sum_contributed,
       CAST(sum(t) AS BIGINT) AS sum_contributions
FROM cards GROUP BY ROLLUP (period_id, account_type)
