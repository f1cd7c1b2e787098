-- Ten most active repositories of every report period.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
per AS (
  SELECT p.period_id, f.repo_id, count(*) AS contributions, count(DISTINCT f.user_id) AS contributors
  FROM first_delivery f JOIN report_periods p ON f.occurred_at >= p.start_at AND f.occurred_at < p.end_at
  WHERE f.repo_id IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period_id ORDER BY contributions DESC, repo_id) AS rank FROM per
)
SELECT x.period_id, CAST(x.rank AS INTEGER) AS rank, x.repo_id, r.name, r.owner_id,
       CAST(x.contributions AS BIGINT) AS contributions, CAST(x.contributors AS BIGINT) AS contributors
FROM ranked x LEFT JOIN repositories r ON r.repo_id = x.repo_id
WHERE x.rank <= 10
