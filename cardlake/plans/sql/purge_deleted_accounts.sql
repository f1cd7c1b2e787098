-- Rows of each table, and those that belong to accounts that no longer exist.
WITH white AS (SELECT ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160) AS space),
folded AS (SELECT lower(trim(login, space)) AS login FROM accounts, white),
owners AS (
  SELECT 'contribution_log' AS table_name, user_id IS NOT NULL AND user_id NOT IN (SELECT account_id FROM accounts) AS removed FROM contribution_log
  UNION ALL
  SELECT 'repositories', owner_id IS NOT NULL AND owner_id NOT IN (SELECT account_id FROM accounts) FROM repositories
  UNION ALL
  SELECT 'api_responses', login IS NOT NULL AND lower(trim(login, space)) NOT IN (SELECT login FROM folded) FROM api_responses, white
  UNION ALL
  SELECT 'cohort_members', login IS NOT NULL AND lower(trim(login, space)) NOT IN (SELECT login FROM folded) FROM cohort_members, white
)
SELECT table_name, count(*) AS rows_before, CAST(count(*) FILTER (WHERE removed) AS BIGINT) AS rows_removed,
       CAST(count(*) FILTER (WHERE NOT removed) AS BIGINT) AS rows_kept
FROM owners GROUP BY table_name
