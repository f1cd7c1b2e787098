-- One-row report of copies, redeliveries, bad kinds, missing times and dangling ids.
WITH l AS (SELECT *, upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k FROM contribution_log)
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(DISTINCT contribution_id) FROM contribution_log) AS BIGINT) AS ids,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contribution_log) d) AS BIGINT) AS exact_copies,
       CAST((SELECT count(*) FROM (SELECT contribution_id FROM contribution_log GROUP BY 1 HAVING count(DISTINCT ingested_at) > 1) r) AS BIGINT) AS redelivered_ids,
       CAST(count(*) FILTER (WHERE k IS NULL OR k NOT IN ('COMMIT', 'PULL_REQUEST', 'ISSUE', 'PULL_REQUEST_REVIEW', 'REPOSITORY', 'DISCUSSION')) AS BIGINT) AS bad_kind,
       CAST(count(*) FILTER (WHERE k IN ('COMMIT', 'PULL_REQUEST', 'ISSUE', 'PULL_REQUEST_REVIEW', 'REPOSITORY', 'DISCUSSION') AND kind <> k) AS BIGINT) AS dirty_kind,
       CAST(count(*) FILTER (WHERE occurred_at IS NULL) AS BIGINT) AS null_occurred,
       CAST(count(*) FILTER (WHERE user_id NOT IN (SELECT account_id FROM accounts)) AS BIGINT) AS unknown_user,
       CAST(count(*) FILTER (WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM repositories)) AS BIGINT) AS unknown_repo,
       CAST(count(*) FILTER (WHERE repo_id IS NULL) AS BIGINT) AS null_repo
FROM l
