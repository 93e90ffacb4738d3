-- region name variants
WITH raw AS (
  SELECT region AS raw_value FROM meter_readings UNION ALL SELECT region FROM demand_daily
  UNION ALL SELECT region FROM feature_daily UNION ALL SELECT region FROM cluster_capacity
  UNION ALL SELECT home_region FROM subscriptions
)
SELECT array_to_string(list_transform(string_split(regexp_replace(regexp_replace(raw_value, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS canonical, raw_value, count(*) AS rows, raw_value = array_to_string(list_transform(string_split(regexp_replace(regexp_replace(raw_value, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS is_canonical
FROM raw WHERE raw_value IS NOT NULL GROUP BY raw_value
