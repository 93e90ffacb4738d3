-- api payload ingest
WITH ok AS (
  SELECT min(response_id) AS response_id, body FROM api_responses WHERE status_code = 200 GROUP BY body
), v AS (
  SELECT * FROM ok WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), r AS (
  SELECT response_id, body, unnest(range(CAST(coalesce(json_array_length(body, '$.records'), 0) AS BIGINT))) AS i FROM v
), rec AS (
  SELECT response_id, CAST(i AS INTEGER) AS record_index,
         CAST(json_extract(body, '$.subscription') AS BIGINT) AS subscription_id,
         CAST(json_extract(body, '$.cluster') AS BIGINT) AS cluster_id,
         json_extract_string(body, '$.region') AS region, json_extract_string(body, '$.service') AS service,
         CAST(json_extract_string(body, '$.window_start') AS TIMESTAMPTZ) AS window_start,
         CAST(json_extract_string(body, '$.records[' || i || '].ts') AS TIMESTAMPTZ) AS ts,
         json_extract_string(body, '$.records[' || i || '].meter') AS meter,
         TRY_CAST(json_extract_string(body, '$.records[' || i || '].quantity') AS DOUBLE) AS quantity
  FROM r
)
SELECT * FROM rec
