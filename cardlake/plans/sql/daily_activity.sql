-- Contribution calendar per user, UTC day and kind.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
)
SELECT user_id, CAST(timezone('UTC', occurred_at) AS DATE) AS day,
       CASE WHEN k IN ('COMMIT', 'PULL_REQUEST', 'ISSUE', 'PULL_REQUEST_REVIEW', 'REPOSITORY', 'DISCUSSION') THEN k ELSE 'OTHER' END AS kind,
       CAST(count(*) AS BIGINT) AS contributions, CAST(count(DISTINCT repo_id) AS BIGINT) AS repositories
FROM first_delivery WHERE occurred_at IS NOT NULL
GROUP BY ALL
