-- feed quality report
SELECT 'demand_daily' AS table_name, 'region' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_replace(region, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS blanks, count(DISTINCT region) AS distinct_values FROM demand_daily
UNION ALL
SELECT 'demand_daily' AS table_name, 'service' AS column_name, count(*) AS rows, count(*) FILTER (WHERE service IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_replace(service, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS blanks, count(DISTINCT service) AS distinct_values FROM demand_daily
UNION ALL
SELECT 'demand_daily' AS table_name, 'cluster_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cluster_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT cluster_id) AS distinct_values FROM demand_daily
UNION ALL
SELECT 'demand_daily' AS table_name, 'usage_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE usage_date IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT usage_date) AS distinct_values FROM demand_daily
UNION ALL
SELECT 'demand_daily' AS table_name, 'demand_actual' AS column_name, count(*) AS rows, count(*) FILTER (WHERE demand_actual IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(demand_actual)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT demand_actual) AS distinct_values FROM demand_daily
UNION ALL
SELECT 'demand_daily' AS table_name, 'usage_units' AS column_name, count(*) AS rows, count(*) FILTER (WHERE usage_units IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(usage_units)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT usage_units) AS distinct_values FROM demand_daily
UNION ALL
SELECT 'demand_daily' AS table_name, 'storage_tb' AS column_name, count(*) AS rows, count(*) FILTER (WHERE storage_tb IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(storage_tb)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT storage_tb) AS distinct_values FROM demand_daily
UNION ALL
SELECT 'demand_daily' AS table_name, 'ingested_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ingested_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT ingested_at) AS distinct_values FROM demand_daily
UNION ALL
SELECT 'demand_daily' AS table_name, 'source_file' AS column_name, count(*) AS rows, count(*) FILTER (WHERE source_file IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_replace(source_file, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS blanks, count(DISTINCT source_file) AS distinct_values FROM demand_daily
UNION ALL
SELECT 'feature_daily' AS table_name, 'region' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_replace(region, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS blanks, count(DISTINCT region) AS distinct_values FROM feature_daily
UNION ALL
SELECT 'feature_daily' AS table_name, 'service' AS column_name, count(*) AS rows, count(*) FILTER (WHERE service IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_replace(service, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS blanks, count(DISTINCT service) AS distinct_values FROM feature_daily
UNION ALL
SELECT 'feature_daily' AS table_name, 'cluster_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cluster_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT cluster_id) AS distinct_values FROM feature_daily
UNION ALL
SELECT 'feature_daily' AS table_name, 'usage_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE usage_date IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT usage_date) AS distinct_values FROM feature_daily
UNION ALL
SELECT 'feature_daily' AS table_name, 'usage_lag_1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE usage_lag_1 IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(usage_lag_1)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT usage_lag_1) AS distinct_values FROM feature_daily
UNION ALL
SELECT 'feature_daily' AS table_name, 'usage_lag_7' AS column_name, count(*) AS rows, count(*) FILTER (WHERE usage_lag_7 IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(usage_lag_7)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT usage_lag_7) AS distinct_values FROM feature_daily
UNION ALL
SELECT 'feature_daily' AS table_name, 'week_over_week_growth' AS column_name, count(*) AS rows, count(*) FILTER (WHERE week_over_week_growth IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(week_over_week_growth)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT week_over_week_growth) AS distinct_values FROM feature_daily
UNION ALL
SELECT 'feature_daily' AS table_name, 'seasonality_factor' AS column_name, count(*) AS rows, count(*) FILTER (WHERE seasonality_factor IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(seasonality_factor)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT seasonality_factor) AS distinct_values FROM feature_daily
UNION ALL
SELECT 'market_indicators' AS table_name, 'month' AS column_name, count(*) AS rows, count(*) FILTER (WHERE month IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT month) AS distinct_values FROM market_indicators
UNION ALL
SELECT 'market_indicators' AS table_name, 'cloud_demand_index' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cloud_demand_index IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(cloud_demand_index)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT cloud_demand_index) AS distinct_values FROM market_indicators
UNION ALL
SELECT 'market_indicators' AS table_name, 'gdp_growth' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gdp_growth IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(gdp_growth)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT gdp_growth) AS distinct_values FROM market_indicators
UNION ALL
SELECT 'market_indicators' AS table_name, 'inflation' AS column_name, count(*) AS rows, count(*) FILTER (WHERE inflation IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(inflation)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT inflation) AS distinct_values FROM market_indicators
UNION ALL
SELECT 'market_indicators' AS table_name, 'competitor_price_index' AS column_name, count(*) AS rows, count(*) FILTER (WHERE competitor_price_index IS NULL) AS nulls, CAST(count(*) FILTER (WHERE isnan(competitor_price_index)) AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT competitor_price_index) AS distinct_values FROM market_indicators
UNION ALL
SELECT 'market_indicators' AS table_name, 'published_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE published_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS blanks, count(DISTINCT published_at) AS distinct_values FROM market_indicators
UNION ALL
SELECT 'market_indicators' AS table_name, 'source' AS column_name, count(*) AS rows, count(*) FILTER (WHERE source IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) FILTER (WHERE regexp_replace(source, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS blanks, count(DISTINCT source) AS distinct_values FROM market_indicators
