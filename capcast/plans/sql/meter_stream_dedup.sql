-- one row per delivered version (reading_id, ingested_at), columns unchanged
SELECT DISTINCT reading_id, ingested_at, subscription_id, resource_id, cluster_id, region, service,
       meter_name, unit, reading_start, quantity
FROM meter_readings
