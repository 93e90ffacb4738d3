-- latest vintage per month
SELECT l.month, l.cloud_demand_index, l.gdp_growth, l.inflation, l.competitor_price_index, l.source, l.published_at,
       CAST(c.v AS INTEGER) AS vintages
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY published_at DESC) AS rn
                     FROM market_indicators) WHERE rn = 1) l
JOIN (SELECT month, count(DISTINCT published_at) AS v FROM market_indicators GROUP BY month) c USING (month)
