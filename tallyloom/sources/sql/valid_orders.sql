-- clock is the latest ts that the lane has seen once the order has arrived.
SELECT * EXCLUDE (reason),
    price::DECIMAL(38, 2) * quantity AS amount,
    max(ts) OVER (PARTITION BY lane ORDER BY record_id) AS clock
FROM order_records
WHERE reason IS NULL
