-- Per repository in 2025: the fewest contributors covering half of its counted
-- contributions, ranking every contributor by their own count.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, occurred_at
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
per_user AS (
  SELECT repo_id, user_id, count(*) AS n
  FROM first_delivery
  WHERE occurred_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND repo_id IS NOT NULL AND user_id IS NOT NULL
  GROUP BY repo_id, user_id
),
ranked AS (
  SELECT repo_id, n,
         row_number() OVER (PARTITION BY repo_id ORDER BY n DESC, user_id) AS k,
         sum(n) OVER (PARTITION BY repo_id ORDER BY n DESC, user_id ROWS UNBOUNDED PRECEDING) AS covered,
         sum(n) OVER (PARTITION BY repo_id) AS total,
         count(*) OVER (PARTITION BY repo_id) AS users,
         max(n) OVER (PARTITION BY repo_id) AS top_n
  FROM per_user
)
SELECT repo_id, CAST(total AS BIGINT) AS contributions, CAST(users AS BIGINT) AS contributors,
       CAST(min(k) AS BIGINT) AS bus_factor, CAST(top_n AS DOUBLE) / total AS top_share
FROM ranked
WHERE 2 * covered >= total
GROUP BY repo_id, total, users, top_n
