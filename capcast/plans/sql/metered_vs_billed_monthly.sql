-- metered usage and billed units per cluster and month, with the days that only one source has
WITH metered AS (
  SELECT cluster_id, day,
         sum(quantity) FILTER (WHERE unit = 'core_hours') AS core_hours, sum(quantity) FILTER (WHERE unit = 'gb_hours') AS gb_hours
  FROM (SELECT *, CAST(timezone('UTC', reading_start) AS DATE) AS day,
               row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) AS rn FROM meter_readings)
  WHERE rn = 1 AND cluster_id IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(quantity)
    AND day BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
  GROUP BY cluster_id, day
), billed AS (
  SELECT cluster_id, usage_date AS day, CASE WHEN isnan(usage_units) THEN 0 ELSE coalesce(usage_units, 0) END AS units
  FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn FROM demand_daily)
  WHERE rn = 1 AND usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
)
SELECT coalesce(b.cluster_id, m.cluster_id) AS cluster_id, CAST(date_trunc('month', coalesce(b.day, m.day)) AS DATE) AS month,
       CAST(count(b.day) AS INT) AS billed_days, CAST(count(m.day) AS INT) AS metered_days,
       CAST(count(*) FILTER (WHERE m.day IS NULL) AS INT) AS billed_only_days,
       CAST(count(*) FILTER (WHERE b.day IS NULL) AS INT) AS metered_only_days,
       coalesce(sum(b.units), 0) AS billed_units, coalesce(sum(m.core_hours), 0) AS core_hours, coalesce(sum(m.gb_hours), 0) AS gb_hours
FROM billed b FULL JOIN metered m ON b.cluster_id = m.cluster_id AND b.day = m.day
GROUP BY 1, 2
