-- series normalization
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
    FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') WHERE rn = 1
), series AS (
  SELECT cluster_id, usage_date, region, service,
         coalesce(CASE WHEN isnan(v) THEN NULL ELSE v END, 0.0) AS y
  FROM (SELECT *, CASE WHEN lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) = 'compute'
                       THEN demand_actual ELSE storage_tb END AS v FROM kept)
), s AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY usage_date DESC) > 30 AS train FROM series
), st AS (
  SELECT *, avg(CASE WHEN train THEN y END) OVER w AS m, stddev_pop(CASE WHEN train THEN y END) OVER w AS sd,
         min(CASE WHEN train THEN y END) OVER w AS lo, max(CASE WHEN train THEN y END) OVER w AS hi
  FROM s WINDOW w AS (PARTITION BY cluster_id)
)
SELECT cluster_id, usage_date, y, CASE WHEN sd <> 0 THEN (y - m) / sd END AS z_score,
       CASE WHEN hi <> lo THEN (y - lo) / (hi - lo) END AS min_max
FROM st
