-- late arrival report
WITH v AS (SELECT DISTINCT reading_id, ingested_at, reading_start, service FROM meter_readings),
d AS (SELECT *, (epoch_us(ingested_at) - epoch_us(reading_start)) / 3.6e9 AS delay FROM v)
SELECT CAST(timezone('UTC', reading_start) AS DATE) AS day, array_to_string(list_transform(string_split(regexp_replace(regexp_replace(service, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS service, count(*) AS versions,
       count(*) FILTER (WHERE delay > 24) AS late_versions,
       count(*) FILTER (WHERE delay > 24) / count(*) AS late_share, max(delay) AS max_delay_hours
FROM d GROUP BY ALL
