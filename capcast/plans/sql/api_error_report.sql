-- api error report
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY body ORDER BY requested_at, response_id) AS k FROM api_responses
)
SELECT endpoint, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS responses,
       count(*) FILTER (WHERE status_code = 429) AS throttled, count(*) FILTER (WHERE status_code = 503) AS unavailable,
       count(*) FILTER (WHERE status_code = 200 AND NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS invalid_json,
       count(*) FILTER (WHERE k > 1) AS refetched
FROM r GROUP BY ALL
