-- current demand table: latest arrival per cluster and day, columns unchanged
SELECT cluster_id, usage_date, region, service, demand_actual, usage_units, storage_tb, ingested_at, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
      FROM demand_daily) WHERE rn = 1
