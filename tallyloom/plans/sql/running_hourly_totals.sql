SELECT lane, record_id, window_start, amount,
    sum(amount) OVER (PARTITION BY lane, window_start ORDER BY record_id) AS running_total
FROM (SELECT *, date_trunc('hour', ts) AS window_start FROM valid_orders)
WHERE clock < window_start + INTERVAL 1 HOUR
