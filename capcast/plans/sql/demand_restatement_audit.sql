-- demand restatement audit
WITH d AS (SELECT DISTINCT * FROM demand_daily)
SELECT cluster_id, usage_date, CAST(count(*) AS INTEGER) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       arg_min_null(demand_actual, ingested_at) AS first_demand, arg_max_null(demand_actual, ingested_at) AS last_demand,
       CASE WHEN arg_min_null(demand_actual, ingested_at) <> 0
            THEN arg_max_null(demand_actual, ingested_at) / arg_min_null(demand_actual, ingested_at) - 1 END AS relative_change
FROM d GROUP BY cluster_id, usage_date HAVING count(*) > 1
