-- manifest of the end-to-end run: rows each written table must hold
WITH kept AS (
  SELECT DISTINCT cluster_id, usage_date,
         lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) AS svc
  FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
), clusters AS (
  SELECT cluster_id, any_value(svc) AS svc, count(*) AS n FROM kept GROUP BY cluster_id
)
SELECT 'bronze_demand' AS table_name, count(*) AS row_count FROM demand_daily
UNION ALL SELECT 'bronze_feature', count(*) FROM feature_daily
UNION ALL SELECT 'bronze_external', count(*) FROM market_indicators
UNION ALL SELECT 'silver_feature', count(*) FROM (SELECT DISTINCT * FROM feature_daily)
UNION ALL SELECT 'silver_external', count(*) FROM (SELECT DISTINCT * FROM market_indicators)
UNION ALL SELECT 'silver_demand', count(*) FROM (SELECT DISTINCT * FROM demand_daily)
UNION ALL SELECT 'gold', count(*) FROM kept
UNION ALL SELECT 'comparison_daily_compute', 5 * count(*) FILTER (WHERE svc = 'compute') FROM clusters
UNION ALL SELECT 'comparison_daily_storage', 8 * count(*) FILTER (WHERE svc = 'storage') FROM clusters
UNION ALL SELECT 'comparison_monthly_storage', 5 * count(*) FILTER (WHERE svc = 'storage') FROM clusters
UNION ALL SELECT 'forecast_compute', CAST(coalesce(sum(least(30, n)) FILTER (WHERE svc = 'compute'), 0) AS BIGINT) FROM clusters
UNION ALL SELECT 'forecast_storage', 12 * count(*) FILTER (WHERE svc = 'storage') FROM clusters
