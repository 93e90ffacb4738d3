-- tenant top consumers
WITH lr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) AS rn FROM meter_readings)
  WHERE rn = 1
), ps AS (
  SELECT CAST(date_trunc('month', timezone('UTC', reading_start)) AS DATE) AS month, subscription_id, sum(quantity) AS core_hours
  FROM lr WHERE unit = 'core_hours' AND quantity IS NOT NULL AND NOT isnan(quantity) GROUP BY ALL
), rk AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY core_hours DESC, subscription_id) AS rank FROM ps
)
SELECT month, CAST(rank AS INTEGER) AS rank, rk.subscription_id, s.display_name, s.segment, core_hours
FROM rk LEFT JOIN subscriptions s USING (subscription_id) WHERE rank <= 10
