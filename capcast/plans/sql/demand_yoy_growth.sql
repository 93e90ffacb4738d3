-- demand yoy growth
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
    FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') WHERE rn = 1
), cd AS (
  SELECT array_to_string(list_transform(string_split(regexp_replace(regexp_replace(region, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(regexp_replace(regexp_replace(service, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS service, cluster_id, usage_date,
         coalesce(CASE WHEN isnan(demand_actual) THEN NULL ELSE demand_actual END, 0.0) AS demand_actual FROM kept
), mo AS (
  SELECT region, service, CAST(date_trunc('month', usage_date) AS DATE) AS month, sum(demand_actual) AS total_demand
  FROM cd GROUP BY ALL
)
SELECT a.region, a.service, a.month, a.total_demand, b.total_demand AS prior_year_demand,
       CASE WHEN b.total_demand <> 0 THEN a.total_demand / b.total_demand - 1 END AS yoy_growth
FROM mo a LEFT JOIN mo b ON a.region = b.region AND a.service = b.service
                        AND b.month = a.month - INTERVAL 12 MONTH
