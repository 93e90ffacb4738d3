-- region daily demand
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
    FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') WHERE rn = 1
), series AS (
  SELECT cluster_id, usage_date, region, service,
         coalesce(CASE WHEN isnan(v) THEN NULL ELSE v END, 0.0) AS y
  FROM (SELECT *, CASE WHEN lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) = 'compute'
                       THEN demand_actual ELSE storage_tb END AS v FROM kept)
), rd AS (
  SELECT array_to_string(list_transform(string_split(regexp_replace(regexp_replace(region, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(regexp_replace(regexp_replace(service, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS service, usage_date,
         sum(coalesce(CASE WHEN isnan(demand_actual) THEN NULL ELSE demand_actual END, 0.0)) AS demand_actual,
         sum(coalesce(CASE WHEN isnan(usage_units) THEN NULL ELSE usage_units END, 0.0)) AS usage_units,
         sum(coalesce(CASE WHEN isnan(storage_tb) THEN NULL ELSE storage_tb END, 0.0)) AS storage_tb,
         CAST(count(*) AS INTEGER) AS clusters
  FROM kept GROUP BY ALL
)
SELECT region, service, usage_date, demand_actual, usage_units, storage_tb, clusters FROM rd
