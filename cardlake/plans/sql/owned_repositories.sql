-- Each owner's first 100 repositories by repo_id.
SELECT owner_id, repo_id, CAST(rn AS INTEGER) AS rank, stargazer_count
FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY repo_id) AS rn
      FROM repositories WHERE owner_id IS NOT NULL) r
WHERE rn <= 100
