-- Per owner: stars over its first 100 repositories and over all of them.
SELECT owner_id,
       CAST(sum(CASE WHEN rn <= 100 THEN coalesce(stargazer_count, 0) ELSE 0 END) AS BIGINT) AS total_stars,
       CAST(sum(coalesce(stargazer_count, 0)) AS BIGINT) AS total_stars_all
FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY repo_id) AS rn
      FROM repositories WHERE owner_id IS NOT NULL) r
GROUP BY owner_id
