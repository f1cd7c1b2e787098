-- Six card metrics per account for the year 2025, star cap 100.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
counted AS (SELECT * FROM first_delivery WHERE occurred_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
act AS (
  SELECT user_id,
         CAST(count(*) FILTER (WHERE k = 'COMMIT') AS BIGINT) AS total_commits,
         CAST(count(*) FILTER (WHERE k = 'PULL_REQUEST') AS BIGINT) AS total_prs,
         CAST(count(*) FILTER (WHERE k = 'ISSUE') AS BIGINT) AS total_issues,
         CAST(count(DISTINCT repo_id) FILTER (WHERE k IN ('COMMIT', 'ISSUE', 'PULL_REQUEST')) AS BIGINT) AS contributed_to,
         CAST(count(*) AS BIGINT) AS total_contributions
  FROM counted GROUP BY user_id
),
ranked AS (
  SELECT owner_id, stargazer_count, row_number() OVER (PARTITION BY owner_id ORDER BY repo_id) AS rn
  FROM repositories WHERE owner_id IS NOT NULL
),
stars AS (SELECT owner_id, CAST(sum(coalesce(stargazer_count, 0)) AS BIGINT) AS total_stars FROM ranked WHERE rn <= 100 GROUP BY owner_id)
SELECT a.account_id, a.login,
       coalesce(s.total_stars, 0) AS total_stars,
       coalesce(t.total_commits, 0) AS total_commits,
       coalesce(t.total_prs, 0) AS total_prs,
       coalesce(t.total_issues, 0) AS total_issues,
       coalesce(t.contributed_to, 0) AS contributed_to,
       coalesce(t.total_contributions, 0) AS total_contributions
FROM accounts a
LEFT JOIN stars s ON s.owner_id = a.account_id
LEFT JOIN act t ON t.user_id = a.account_id
