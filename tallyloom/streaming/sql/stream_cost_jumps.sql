SELECT *, (price::DECIMAL(38, 2) - previous_price)::DOUBLE / previous_price::DOUBLE AS relative_change
FROM (
    SELECT record_id, ts, sock_id, price, lag(price) OVER (PARTITION BY sock_id ORDER BY record_id) AS previous_price
    FROM valid_orders
    WHERE lane = 'purchase'
)
WHERE previous_price > 0 AND 5 * abs(price::DECIMAL(38, 2) - previous_price) > previous_price
