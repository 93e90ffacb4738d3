-- cluster peak hour usage
WITH lr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) AS rn FROM meter_readings)
  WHERE rn = 1
), h AS (
  SELECT cluster_id, reading_start, sum(quantity) AS hq FROM lr
  WHERE unit = 'core_hours' AND cluster_id IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(quantity) GROUP BY ALL
)
SELECT cluster_id, CAST(timezone('UTC', reading_start) AS DATE) AS day, arg_max_null(reading_start, (hq, -epoch_us(reading_start))) AS peak_hour,
       max(hq) AS peak_quantity, sum(hq) AS daily_quantity, CAST(count(*) AS INTEGER) AS active_hours
FROM h GROUP BY ALL
