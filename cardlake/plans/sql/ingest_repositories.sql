-- Repositories with their owner's login and type resolved.
SELECT r.repo_id, r.owner_id, r.name, r.is_fork, r.is_archived, r.stargazer_count, r.created_at, r.pushed_at,
       a.login AS owner_login, a.account_type AS owner_type,
       CASE WHEN r.owner_id IS NULL THEN NULL ELSE a.account_id IS NOT NULL END AS owner_exists
FROM repositories r LEFT JOIN accounts a ON a.account_id = r.owner_id
