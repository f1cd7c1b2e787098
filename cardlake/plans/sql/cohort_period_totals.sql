-- Member activity totals of every cohort in every report period.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
members AS (
  SELECT DISTINCT m.cohort, a.account_id
  FROM cohort_members m JOIN accounts a ON a.login = trim(m.login, ' ' || chr(9) || chr(10) || chr(13))
  WHERE m.login IS NOT NULL
),
act AS (
  SELECT p.period_id, f.user_id,
         count(*) FILTER (WHERE k = 'COMMIT') AS c, count(*) FILTER (WHERE k = 'PULL_REQUEST') AS pr,
         count(*) FILTER (WHERE k = 'ISSUE') AS i, count(*) AS t
  FROM first_delivery f JOIN report_periods p ON f.occurred_at >= p.start_at AND f.occurred_at < p.end_at
  GROUP BY ALL
)
SELECT m.cohort, p.period_id, p.label, CAST(count(*) AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE coalesce(a.t, 0) > 0) AS BIGINT) AS active_members,
       CAST(coalesce(sum(a.c), 0) AS BIGINT) AS total_commits, CAST(coalesce(sum(a.pr), 0) AS BIGINT) AS total_prs,
       CAST(coalesce(sum(a.i), 0) AS BIGINT) AS total_issues, CAST(coalesce(sum(a.t), 0) AS BIGINT) AS total_contributions
FROM members m CROSS JOIN report_periods p
LEFT JOIN act a ON a.user_id = m.account_id AND a.period_id = p.period_id
GROUP BY m.cohort, p.period_id, p.label
