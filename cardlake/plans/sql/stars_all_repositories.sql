-- Per account: uncapped stars, stars over the first 100 repositories, repositories owned.
WITH r AS (
  SELECT owner_id,
         CAST(sum(coalesce(stargazer_count, 0)) AS BIGINT) AS total_stars,
         CAST(sum(CASE WHEN rn <= 100 THEN coalesce(stargazer_count, 0) ELSE 0 END) AS BIGINT) AS capped_stars,
         CAST(count(*) AS BIGINT) AS repositories
  FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY repo_id) AS rn FROM repositories) x
  WHERE owner_id IS NOT NULL GROUP BY owner_id
)
SELECT a.account_id, coalesce(r.total_stars, 0) AS total_stars, coalesce(r.capped_stars, 0) AS capped_stars,
       coalesce(r.repositories, 0) AS repositories
FROM accounts a LEFT JOIN r ON r.owner_id = a.account_id
