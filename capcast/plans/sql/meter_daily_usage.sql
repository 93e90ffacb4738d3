-- meter daily usage
WITH lr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) AS rn FROM meter_readings)
  WHERE rn = 1
)
SELECT CAST(timezone('UTC', reading_start) AS DATE) AS day, array_to_string(list_transform(string_split(regexp_replace(regexp_replace(region, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(regexp_replace(regexp_replace(service, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS service, cluster_id, unit,
       sum(CASE WHEN isnan(quantity) THEN NULL ELSE quantity END) AS total_quantity, count(*) AS readings, count(DISTINCT resource_id) AS resources
FROM lr GROUP BY ALL
