-- tag usage breakdown
WITH lr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) AS rn FROM meter_readings)
  WHERE rn = 1
), t AS (
  SELECT reading_id, unit, quantity,
         unnest(list_distinct(list_filter(list_transform(tags, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))),
                                          lambda x: x IS NOT NULL AND x <> ''))) AS tag
  FROM lr WHERE tags IS NOT NULL AND len(tags) > 0
)
SELECT tag, unit, count(*) AS readings, sum(CASE WHEN isnan(quantity) THEN NULL ELSE quantity END) AS total_quantity
FROM t GROUP BY ALL
