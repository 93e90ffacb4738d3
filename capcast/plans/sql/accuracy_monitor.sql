-- accuracy monitor
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
    FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') WHERE rn = 1
), series AS (
  SELECT cluster_id, usage_date, region, service,
         coalesce(CASE WHEN isnan(v) THEN NULL ELSE v END, 0.0) AS y
  FROM (SELECT *, CASE WHEN lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) = 'compute'
                       THEN demand_actual ELSE storage_tb END AS v FROM kept)
), f AS (
  SELECT cluster_id, usage_date, y,
    CASE WHEN count(*) OVER (PARTITION BY cluster_id ORDER BY usage_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) >= 7
         THEN avg(y) OVER (PARTITION BY cluster_id ORDER BY usage_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS forecast
  FROM series
), a AS (
  SELECT *, CASE WHEN y <> 0 THEN abs(y - forecast) / abs(y) END AS ape FROM f
), r AS (
  SELECT *, 100 * avg(ape) OVER (PARTITION BY cluster_id ORDER BY usage_date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS rolling_mape FROM a
)
SELECT cluster_id, usage_date, y, forecast, rolling_mape, coalesce(rolling_mape > 10, false) AS flagged FROM r
