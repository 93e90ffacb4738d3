-- series profile
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
    FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') WHERE rn = 1
), series AS (
  SELECT cluster_id, usage_date, region, service,
         coalesce(CASE WHEN isnan(v) THEN NULL ELSE v END, 0.0) AS y
  FROM (SELECT *, CASE WHEN lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) = 'compute'
                       THEN demand_actual ELSE storage_tb END AS v FROM kept)
), raw AS (
  SELECT cluster_id, count(*) AS raw_rows FROM demand_daily GROUP BY cluster_id
), d AS (
  SELECT cluster_id, usage_date, count(*) AS n FROM (SELECT DISTINCT * FROM demand_daily) GROUP BY ALL
), ds AS (
  SELECT cluster_id, sum(n) AS distinct_rows, count(*) FILTER (WHERE n > 1) AS restated_days FROM d GROUP BY cluster_id
), ks AS (
  SELECT cluster_id, count(*) AS kept_rows, min(usage_date) AS first_date, max(usage_date) AS last_date,
    count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS null_targets, count(*) FILTER (WHERE v = 0) AS zero_targets
  FROM (SELECT *, CASE WHEN lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) = 'compute'
                       THEN demand_actual ELSE storage_tb END AS v FROM kept) GROUP BY cluster_id
)
SELECT raw.cluster_id, raw_rows, CAST(raw_rows - distinct_rows AS BIGINT) AS duplicate_rows, restated_days,
       coalesce(kept_rows, 0) AS kept_rows, first_date, last_date,
       CAST(date_diff('day', first_date, last_date) + 1 - coalesce(kept_rows, 0) AS BIGINT) AS missing_days,
       coalesce(null_targets, 0) AS null_targets, coalesce(zero_targets, 0) AS zero_targets,
       coalesce(kept_rows, 0) - least(30, coalesce(kept_rows, 0)) AS train_rows,
       least(30, coalesce(kept_rows, 0)) AS test_rows
FROM raw LEFT JOIN ds USING (cluster_id) LEFT JOIN ks USING (cluster_id)
