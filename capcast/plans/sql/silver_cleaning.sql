-- silver cleaning: distinct rows first, then null/NaN numbers to 0 and null text to 'Unknown'
SELECT coalesce(region, 'Unknown') AS region, coalesce(service, 'Unknown') AS service,
       coalesce(cluster_id, 0) AS cluster_id, usage_date,
       coalesce(CASE WHEN isnan(demand_actual) THEN NULL ELSE demand_actual END, 0.0) AS demand_actual,
       coalesce(CASE WHEN isnan(usage_units) THEN NULL ELSE usage_units END, 0.0) AS usage_units,
       coalesce(CASE WHEN isnan(storage_tb) THEN NULL ELSE storage_tb END, 0.0) AS storage_tb,
       ingested_at, coalesce(source_file, 'Unknown') AS source_file
FROM (SELECT DISTINCT * FROM demand_daily)
