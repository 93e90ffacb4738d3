-- calendar alignment
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
    FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') WHERE rn = 1
), series AS (
  SELECT cluster_id, usage_date, region, service,
         coalesce(CASE WHEN isnan(v) THEN NULL ELSE v END, 0.0) AS y
  FROM (SELECT *, CASE WHEN lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) = 'compute'
                       THEN demand_actual ELSE storage_tb END AS v FROM kept)
), b AS (
  SELECT cluster_id, min(usage_date) AS lo, max(usage_date) AS hi FROM series GROUP BY cluster_id
), cal AS (
  SELECT cluster_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS usage_date FROM b
)
SELECT c.cluster_id, c.usage_date,
       coalesce(s.y, last_value(s.y IGNORE NULLS) OVER (PARTITION BY c.cluster_id ORDER BY c.usage_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS y,
       s.cluster_id IS NULL AS filled
FROM cal c LEFT JOIN series s ON s.cluster_id = c.cluster_id AND s.usage_date = c.usage_date
