-- demand breakdown cube
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
    FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') WHERE rn = 1
), cd AS (
  SELECT array_to_string(list_transform(string_split(regexp_replace(regexp_replace(region, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(regexp_replace(regexp_replace(service, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS service, cluster_id, usage_date,
         coalesce(CASE WHEN isnan(demand_actual) THEN NULL ELSE demand_actual END, 0.0) AS demand_actual FROM kept
)
SELECT CASE grouping(region, service) WHEN 0 THEN 'region_service' WHEN 1 THEN 'region'
            WHEN 2 THEN 'service' ELSE 'all' END AS level,
       region, service, sum(demand_actual) AS total_demand, avg(demand_actual) AS mean_demand, count(*) AS rows
FROM cd GROUP BY CUBE (region, service)
