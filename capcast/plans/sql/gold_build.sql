-- gold build
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
    FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') WHERE rn = 1
), f AS (
  SELECT DISTINCT cluster_id, usage_date, usage_lag_1, usage_lag_7, week_over_week_growth, seasonality_factor
  FROM feature_daily
), mi AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY published_at DESC) AS rn
                 FROM market_indicators) WHERE rn = 1
), gold AS (
  SELECT k.cluster_id, k.usage_date, array_to_string(list_transform(string_split(regexp_replace(regexp_replace(k.region, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(regexp_replace(regexp_replace(k.service, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS service,
    coalesce(CASE WHEN isnan(k.demand_actual) THEN NULL ELSE k.demand_actual END, 0.0) AS demand_actual, coalesce(CASE WHEN isnan(k.usage_units) THEN NULL ELSE k.usage_units END, 0.0) AS usage_units, coalesce(CASE WHEN isnan(k.storage_tb) THEN NULL ELSE k.storage_tb END, 0.0) AS storage_tb,
    CASE WHEN f.cluster_id IS NOT NULL THEN coalesce(f.usage_lag_1, 0.0) END AS usage_lag_1,
    CASE WHEN f.cluster_id IS NOT NULL THEN coalesce(f.usage_lag_7, 0.0) END AS usage_lag_7,
    CASE WHEN f.cluster_id IS NOT NULL THEN coalesce(f.week_over_week_growth, 0.0) END AS week_over_week_growth,
    CASE WHEN f.cluster_id IS NOT NULL THEN coalesce(f.seasonality_factor, 0.0) END AS seasonality_factor,
    CASE WHEN mi.month IS NOT NULL THEN coalesce(mi.cloud_demand_index, 0.0) END AS cloud_demand_index,
    CASE WHEN mi.month IS NOT NULL THEN coalesce(mi.gdp_growth, 0.0) END AS gdp_growth,
    CASE WHEN mi.month IS NOT NULL THEN coalesce(mi.inflation, 0.0) END AS inflation,
    CASE WHEN mi.month IS NOT NULL THEN coalesce(mi.competitor_price_index, 0.0) END AS competitor_price_index
  FROM kept k LEFT JOIN f ON f.cluster_id = k.cluster_id AND f.usage_date = k.usage_date
              LEFT JOIN mi ON mi.month = date_trunc('month', k.usage_date)
)
SELECT * FROM gold
