-- Lateness of first deliveries by month of occurrence and lag band.
WITH first_delivery AS (
  SELECT contribution_id, user_id, repo_id, kind, occurred_at, ingested_at, is_private,
         upper(trim(kind, ' ' || chr(9) || chr(10) || chr(13))) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY contribution_id ORDER BY ingested_at) AS rn
        FROM contribution_log) d
  WHERE rn = 1
),
f AS (
  SELECT date_trunc('month', CAST(timezone('UTC', occurred_at) AS DATE)) AS month,
         epoch_us(ingested_at) - epoch_us(occurred_at) AS lag, ingested_at, occurred_at
  FROM first_delivery WHERE occurred_at IS NOT NULL
)
SELECT CAST(month AS DATE) AS month,
       CASE WHEN lag < 3600000000 THEN 'under_1h' WHEN lag < 86400000000 THEN '1h_to_1d'
            WHEN lag < 7 * 86400000000 THEN '1d_to_7d' WHEN lag < 30 * 86400000000 THEN '7d_to_30d'
            ELSE 'over_30d' END AS band,
       CAST(count(*) AS BIGINT) AS contributions,
       CAST(count(*) FILTER (WHERE timezone('UTC', ingested_at) >= CAST(month AS TIMESTAMP) + INTERVAL 1 MONTH) AS BIGINT) AS after_month,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM f GROUP BY 1, 2
