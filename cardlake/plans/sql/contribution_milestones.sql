-- Each user's 1st, 10th, 100th, ... contribution.
WITH first_delivery AS (
  SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
                            FROM contribution_log) d
  WHERE rn = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY occurred_at, contribution_id) AS place
  FROM first_delivery WHERE occurred_at IS NOT NULL
)
SELECT user_id, CAST(place AS BIGINT) AS milestone, occurred_at AS reached_at, contribution_id, repo_id
FROM numbered WHERE regexp_full_match(CAST(place AS VARCHAR), '10*')
