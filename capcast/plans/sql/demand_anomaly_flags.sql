-- demand anomaly flags
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
    FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') WHERE rn = 1
), series AS (
  SELECT cluster_id, usage_date, region, service,
         coalesce(CASE WHEN isnan(v) THEN NULL ELSE v END, 0.0) AS y
  FROM (SELECT *, CASE WHEN lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) = 'compute'
                       THEN demand_actual ELSE storage_tb END AS v FROM kept)
), z AS (
  SELECT cluster_id, usage_date, y,
    CASE WHEN count(*) OVER w >= 28 AND stddev_pop(y) OVER w <> 0
         THEN (y - avg(y) OVER w) / stddev_pop(y) OVER w END AS z
  FROM series WINDOW w AS (PARTITION BY cluster_id ORDER BY usage_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT cluster_id, usage_date, y, z, coalesce(abs(z) > 3, false) AS anomaly FROM z
