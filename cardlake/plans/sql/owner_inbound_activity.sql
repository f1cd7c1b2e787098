-- Per owning account: 2025 activity received on its repositories, and from whom.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
c AS (
  SELECT f.repo_id, f.user_id, r.owner_id
  FROM first_delivery f JOIN repositories r ON r.repo_id = f.repo_id
  WHERE f.occurred_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND f.occurred_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND r.owner_id IS NOT NULL
)
SELECT a.account_id, a.login, CAST(count(DISTINCT c.repo_id) AS BIGINT) AS active_repositories,
       CAST(count(*) AS BIGINT) AS contributions,
       CAST(count(*) FILTER (WHERE c.user_id <> c.owner_id) AS BIGINT) AS from_others,
       CAST(count(DISTINCT c.user_id) FILTER (WHERE c.user_id <> c.owner_id) AS BIGINT) AS outside_contributors
FROM c JOIN accounts a ON a.account_id = c.owner_id
GROUP BY a.account_id, a.login
