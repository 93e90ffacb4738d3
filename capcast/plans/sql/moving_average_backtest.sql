-- Moving-average backtest per cluster: last 30 rows are test, the mean of the
-- last n train rows is the forecast of every test row.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
  FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
), kept AS (
  SELECT cluster_id, usage_date,
         coalesce(CASE WHEN isnan(v) THEN NULL ELSE v END, 0.0) AS y
  FROM (SELECT cluster_id, usage_date,
               CASE WHEN lower(trim(service, E' \t\n\r')) = 'compute' THEN demand_actual ELSE storage_tb END AS v
        FROM ranked WHERE rn = 1)
), pos AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY usage_date DESC) AS k FROM kept
), w AS (SELECT unnest([7, 14, 30]) AS n),
fc AS (
  SELECT p.cluster_id, w.n,
         CASE WHEN count(*) FILTER (WHERE k > 30) >= w.n
              THEN avg(y) FILTER (WHERE k > 30 AND k <= 30 + w.n) END AS f
  FROM pos p CROSS JOIN w GROUP BY p.cluster_id, w.n
)
SELECT fc.cluster_id, 'MA_' || fc.n AS model, fc.f AS forecast_value,
       100 * avg(CASE WHEN p.y <> 0 THEN abs(p.y - fc.f) / abs(p.y) END) AS mape,
       CAST(count(*) AS INTEGER) AS test_rows,
       CAST(count(*) FILTER (WHERE p.y = 0) AS INTEGER) AS zero_actuals
FROM fc JOIN pos p ON p.cluster_id = fc.cluster_id AND p.k <= 30
GROUP BY fc.cluster_id, fc.n, fc.f
