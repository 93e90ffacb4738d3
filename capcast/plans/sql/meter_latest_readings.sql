-- meter latest readings
WITH lr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) AS rn FROM meter_readings)
  WHERE rn = 1
)
SELECT * FROM lr
