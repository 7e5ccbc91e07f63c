SELECT lane, record_id, amount, sum(amount) OVER (PARTITION BY lane ORDER BY record_id) AS running_total
FROM valid_orders
