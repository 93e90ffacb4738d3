-- moving average features
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
    FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') WHERE rn = 1
), series AS (
  SELECT cluster_id, usage_date, region, service,
         coalesce(CASE WHEN isnan(v) THEN NULL ELSE v END, 0.0) AS y
  FROM (SELECT *, CASE WHEN lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) = 'compute'
                       THEN demand_actual ELSE storage_tb END AS v FROM kept)
)
SELECT cluster_id, usage_date, y,
  CASE WHEN count(*) OVER (PARTITION BY cluster_id ORDER BY usage_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) >= 7
       THEN avg(y) OVER (PARTITION BY cluster_id ORDER BY usage_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma_7,
  CASE WHEN count(*) OVER (PARTITION BY cluster_id ORDER BY usage_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) >= 14
       THEN avg(y) OVER (PARTITION BY cluster_id ORDER BY usage_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS ma_14,
  CASE WHEN count(*) OVER (PARTITION BY cluster_id ORDER BY usage_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 30
       THEN avg(y) OVER (PARTITION BY cluster_id ORDER BY usage_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS ma_30
FROM series
