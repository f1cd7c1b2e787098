-- The 100 accounts with the most capped stars, ties by account_id.
WITH r AS (
  SELECT owner_id,
         sum(CASE WHEN rn <= 100 THEN coalesce(stargazer_count, 0) ELSE 0 END) AS stars,
         count(*) AS repositories
  FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY repo_id) AS rn FROM repositories WHERE owner_id IS NOT NULL) x
  GROUP BY owner_id
), s AS (
  SELECT a.account_id, a.login, CAST(coalesce(r.stars, 0) AS BIGINT) AS total_stars,
         CAST(coalesce(r.repositories, 0) AS BIGINT) AS repositories
  FROM accounts a LEFT JOIN r ON r.owner_id = a.account_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_stars DESC, account_id) AS INTEGER) AS rank, account_id, login, total_stars, repositories
  FROM s) x
WHERE rank <= 100
