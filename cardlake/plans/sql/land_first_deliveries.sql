-- Every contribution's first delivery, as delivered, with the UTC month of occurred_at.
WITH first_delivery AS (
  SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
                            FROM contribution_log) d
  WHERE rn = 1
)
SELECT *, CAST(date_trunc('month', timezone('UTC', occurred_at)) AS DATE) AS month FROM first_delivery
