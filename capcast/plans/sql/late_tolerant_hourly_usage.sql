-- hourly totals of readings that arrived within 48 hours of their hour's end
WITH t AS (
  SELECT *, date_trunc('hour', timezone('UTC', reading_start)) AS window_start FROM meter_readings
), ontime AS (
  SELECT * FROM t WHERE timezone('UTC', ingested_at) <= window_start + INTERVAL 49 HOUR
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) AS rn FROM ontime)
  WHERE rn = 1
)
SELECT timezone('UTC', window_start) AS window_start, array_to_string(list_transform(string_split(regexp_replace(regexp_replace(region, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(regexp_replace(regexp_replace(service, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS service, unit,
       sum(CASE WHEN isnan(quantity) THEN NULL ELSE quantity END) AS total_quantity, count(*) AS readings
FROM latest GROUP BY ALL
