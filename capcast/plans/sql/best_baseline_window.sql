-- best baseline window
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, usage_date ORDER BY ingested_at DESC) AS rn
    FROM demand_daily WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') WHERE rn = 1
), series AS (
  SELECT cluster_id, usage_date, region, service,
         coalesce(CASE WHEN isnan(v) THEN NULL ELSE v END, 0.0) AS y
  FROM (SELECT *, CASE WHEN lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) = 'compute'
                       THEN demand_actual ELSE storage_tb END AS v FROM kept)
), pos AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY usage_date DESC) AS k FROM series
), w AS (SELECT unnest([7, 14, 30]) AS n),
fc AS (
  SELECT p.cluster_id, w.n,
         CASE WHEN count(*) FILTER (WHERE k > 30) >= w.n
              THEN avg(y) FILTER (WHERE k > 30 AND k <= 30 + w.n) END AS f
  FROM pos p CROSS JOIN w GROUP BY p.cluster_id, w.n
), pred AS (
  SELECT fc.cluster_id, 'MA_' || fc.n AS model, fc.n, p.y, fc.f AS yhat
  FROM fc JOIN pos p ON p.cluster_id = fc.cluster_id AND p.k <= 30
), m AS (
  SELECT cluster_id, model, n, 100 * avg(CASE WHEN y <> 0 THEN abs(y - yhat) / abs(y) END) AS mape
  FROM pred GROUP BY cluster_id, model, n
)
SELECT cluster_id, arg_min_null(model, (mape IS NULL, mape, n)) AS best_model, min(mape) AS mape,
       CAST(count(mape) AS INTEGER) AS windows_scored
FROM m GROUP BY cluster_id
