-- capacity asof daily
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
    FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') WHERE rn = 1
), ver AS (
  SELECT cluster_id, CAST(timezone('UTC', effective_from) AS DATE) AS eff_date,
         arg_max_null(change_id, (effective_from, recorded_at, change_id)) AS change_id,
         arg_max_null(capacity_units, (effective_from, recorded_at, change_id)) AS capacity_units
  FROM cluster_capacity GROUP BY ALL
), j AS (
  SELECT k.cluster_id, k.usage_date, k.demand_actual,
         arg_max_null(v.change_id, v.eff_date) AS change_id, arg_max_null(v.capacity_units, v.eff_date) AS capacity_units
  FROM kept k LEFT JOIN ver v ON v.cluster_id = k.cluster_id AND v.eff_date <= k.usage_date
  GROUP BY k.cluster_id, k.usage_date, k.demand_actual
)
SELECT cluster_id, usage_date, change_id, capacity_units FROM j
