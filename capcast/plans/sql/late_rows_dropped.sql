-- readings per hour window that arrived more than 48 hours after the hour ended
SELECT timezone('UTC', w) AS window_start, CAST(count(*) AS BIGINT) AS late_rows
FROM (SELECT date_trunc('hour', timezone('UTC', reading_start)) AS w, timezone('UTC', ingested_at) AS arrived
      FROM meter_readings)
WHERE arrived > w + INTERVAL 49 HOUR
GROUP BY w
