-- One row per contribution with a valid delivery, from its earliest valid delivery.
WITH l AS (
  SELECT *, upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k,
         count(*) OVER (PARTITION BY contribution_id) AS deliveries
  FROM contribution_log
),
v AS (
  SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
  FROM l WHERE occurred_at IS NOT NULL AND k IN ('COMMIT', 'PULL_REQUEST', 'ISSUE', 'PULL_REQUEST_REVIEW', 'REPOSITORY', 'DISCUSSION')
)
SELECT contribution_id, user_id, repo_id, k AS kind, occurred_at, ingested_at AS first_ingested_at, is_private,
       CAST(deliveries AS BIGINT) AS deliveries
FROM v WHERE rn = 1
