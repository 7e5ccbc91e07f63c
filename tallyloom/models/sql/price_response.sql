WITH costs AS (
    SELECT * FROM catalog_messages
    WHERE valid AND lane = 'sale'
    QUALIFY record_id = max(record_id) OVER (PARTITION BY sock_id, ts)
),
used AS (
    SELECT s.sock_type, quantity,
        (price::DECIMAL(38, 2) * 100)::BIGINT / (buy_price::DECIMAL(38, 2) * 100)::BIGINT - 1 AS markup
    FROM (SELECT * FROM valid_orders WHERE lane = 'sale') s
    ASOF JOIN costs c ON s.sock_id = c.sock_id AND s.ts >= c.ts
    WHERE quantity BETWEEN 1 AND 5 AND price > buy_price AND price <= 1.5 * buy_price::DECIMAL(30, 2)
)
SELECT sock_type, count(*) AS n_sales,
    CASE WHEN min(markup) < max(markup) THEN regr_slope(quantity, markup) END AS slope,
    CASE WHEN min(markup) < max(markup) THEN regr_intercept(quantity, markup) END AS intercept
FROM used
GROUP BY sock_type
