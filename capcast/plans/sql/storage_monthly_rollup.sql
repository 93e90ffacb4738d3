-- storage monthly rollup
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
    FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') WHERE rn = 1
)
SELECT cluster_id, CAST(year(usage_date) AS INTEGER) AS year, CAST(month(usage_date) AS INTEGER) AS month,
       make_date(CAST(year(usage_date) AS INTEGER), CAST(month(usage_date) AS INTEGER), 1) AS month_start,
       avg(coalesce(CASE WHEN isnan(storage_tb) THEN NULL ELSE storage_tb END, 0.0)) AS storage_tb_monthly_avg, sum(coalesce(CASE WHEN isnan(storage_tb) THEN NULL ELSE storage_tb END, 0.0)) AS storage_tb_monthly_sum,
       CAST(count(*) AS INTEGER) AS days, max(usage_date) AS latest_date
FROM kept GROUP BY cluster_id, year(usage_date), month(usage_date)
