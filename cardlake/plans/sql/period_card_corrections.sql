-- Per period and account: corrected minus published activity metrics (published saw
-- deliveries landed before the period end plus one day).
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
j AS (
  SELECT p.period_id, f.*, f.ingested_at < p.end_at + INTERVAL 1 DAY AS pub
  FROM first_delivery f JOIN report_periods p ON f.occurred_at >= p.start_at AND f.occurred_at < p.end_at
),
a AS (
  SELECT period_id, user_id,
         count(*) FILTER (WHERE k = 'COMMIT') - count(*) FILTER (WHERE k = 'COMMIT' AND pub) AS d_commits,
         count(*) FILTER (WHERE k = 'PULL_REQUEST') - count(*) FILTER (WHERE k = 'PULL_REQUEST' AND pub) AS d_prs,
         count(*) FILTER (WHERE k = 'ISSUE') - count(*) FILTER (WHERE k = 'ISSUE' AND pub) AS d_issues,
         count(DISTINCT repo_id) FILTER (WHERE k IN ('COMMIT', 'ISSUE', 'PULL_REQUEST'))
           - count(DISTINCT repo_id) FILTER (WHERE k IN ('COMMIT', 'ISSUE', 'PULL_REQUEST') AND pub) AS d_contributed,
         count(*) - count(*) FILTER (WHERE pub) AS d_contributions
  FROM j GROUP BY ALL
)
SELECT period_id, user_id AS account_id, CAST(d_commits AS BIGINT) AS d_commits, CAST(d_prs AS BIGINT) AS d_prs,
       CAST(d_issues AS BIGINT) AS d_issues, CAST(d_contributed AS BIGINT) AS d_contributed,
       CAST(d_contributions AS BIGINT) AS d_contributions
FROM a
WHERE user_id IN (SELECT account_id FROM accounts)
  AND (d_commits <> 0 OR d_prs <> 0 OR d_issues <> 0 OR d_contributed <> 0 OR d_contributions <> 0)
