-- spot usage share
WITH lr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) AS rn FROM meter_readings)
  WHERE rn = 1
), c AS (
  SELECT array_to_string(list_transform(string_split(regexp_replace(regexp_replace(region, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region, CAST(date_trunc('month', timezone('UTC', reading_start)) AS DATE) AS month, quantity, attrs.spot AS spot
  FROM lr WHERE unit = 'core_hours' AND quantity IS NOT NULL AND NOT isnan(quantity)
), a AS (
  SELECT region, month, sum(quantity) AS core_hours,
         sum(CASE WHEN spot THEN quantity ELSE 0.0 END) AS spot_core_hours,
         sum(CASE WHEN spot IS NULL THEN quantity ELSE 0.0 END) AS unknown_core_hours
  FROM c GROUP BY ALL
)
SELECT region, month, core_hours, spot_core_hours, unknown_core_hours,
       CASE WHEN core_hours <> 0 THEN spot_core_hours / core_hours END AS spot_share
FROM a
