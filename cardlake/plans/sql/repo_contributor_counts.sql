-- Per repository active in 2025: contributors, main-kind counts and ownership.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
c AS (SELECT * FROM first_delivery WHERE occurred_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND repo_id IS NOT NULL)
SELECT c.repo_id, r.owner_id, r.repo_id IS NOT NULL AS known,
       CAST(count(DISTINCT c.user_id) AS BIGINT) AS contributors,
       CAST(count(*) FILTER (WHERE k = 'COMMIT') AS BIGINT) AS commits,
       CAST(count(*) FILTER (WHERE k = 'PULL_REQUEST') AS BIGINT) AS prs,
       CAST(count(*) FILTER (WHERE k = 'ISSUE') AS BIGINT) AS issues,
       CAST(count(*) AS BIGINT) AS contributions
FROM c LEFT JOIN repositories r ON r.repo_id = c.repo_id
GROUP BY c.repo_id, r.owner_id, r.repo_id
