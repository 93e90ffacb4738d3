-- segment usage monthly
WITH lr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) AS rn FROM meter_readings)
  WHERE rn = 1
)
SELECT CAST(date_trunc('month', timezone('UTC', reading_start)) AS DATE) AS month, s.segment, unit, sum(CASE WHEN isnan(quantity) THEN NULL ELSE quantity END) AS total_quantity,
       count(DISTINCT lr.subscription_id) AS subscriptions, count(*) AS readings
FROM lr LEFT JOIN subscriptions s USING (subscription_id) GROUP BY ALL
