-- seasonality factor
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
SELECT cluster_id, usage_date,
       CASE WHEN alld <> 0 THEN same / alld END AS seasonality_factor
FROM (SELECT cluster_id, usage_date,
        avg(usage_units) OVER (PARTITION BY cluster_id, isodow(usage_date) ORDER BY usage_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS same,
        avg(usage_units) OVER (PARTITION BY cluster_id ORDER BY usage_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS alld
      FROM u)
