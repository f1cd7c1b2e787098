-- Repositories with at least 1 % of all counted contributions to known repository ids.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
c AS (SELECT repo_id, count(*) AS n FROM first_delivery WHERE occurred_at IS NOT NULL AND repo_id IS NOT NULL GROUP BY repo_id),
t AS (SELECT sum(n) AS total FROM c)
SELECT repo_id, CAST(n AS BIGINT) AS contributions, n / total AS share FROM c, t WHERE n >= total * 0.01
