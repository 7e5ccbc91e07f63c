SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1000000 AS silent_seconds
FROM (SELECT lane, lag(ts) OVER (PARTITION BY lane ORDER BY ts) AS silent_from, ts AS silent_until FROM order_records)
WHERE silent_until > silent_from + INTERVAL 30 MINUTE
