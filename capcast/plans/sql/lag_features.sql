-- lag features
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
    FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') WHERE rn = 1
), series AS (
  SELECT cluster_id, usage_date, region, service,
         coalesce(CASE WHEN isnan(v) THEN NULL ELSE v END, 0.0) AS y
  FROM (SELECT *, CASE WHEN lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) = 'compute'
                       THEN demand_actual ELSE storage_tb END AS v FROM kept)
), u AS (
  SELECT cluster_id, usage_date, CASE WHEN isnan(usage_units) THEN NULL ELSE usage_units END AS usage_units FROM kept
)
SELECT a.cluster_id, a.usage_date, a.usage_units, b.usage_units AS usage_lag_1, c.usage_units AS usage_lag_7
FROM u a LEFT JOIN u b ON b.cluster_id = a.cluster_id AND b.usage_date = a.usage_date - INTERVAL 1 DAY
         LEFT JOIN u c ON c.cluster_id = a.cluster_id AND c.usage_date = a.usage_date - INTERVAL 7 DAY
