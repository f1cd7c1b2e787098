-- First deliveries pointing at a missing account or repository.
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn FROM contribution_log) d WHERE rn = 1
), g AS (
  SELECT f.contribution_id, f.user_id, f.repo_id, f.kind, f.occurred_at,
         a.account_id IS NULL AS missing_user,
         (f.repo_id IS NOT NULL AND r.repo_id IS NULL) AS missing_repo
  FROM f LEFT JOIN accounts a ON a.account_id = f.user_id LEFT JOIN repositories r ON r.repo_id = f.repo_id
)
SELECT * FROM g WHERE missing_user OR missing_repo
