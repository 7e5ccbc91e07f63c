SELECT sale_record_id, purchase_record_id, pair_ts, window_start, profit,
    sum(profit) OVER (PARTITION BY window_start ORDER BY pair_no) AS running_profit
FROM (SELECT *, date_trunc('hour', pair_ts) AS window_start FROM pairs)
WHERE greatest(sale.clock, purchase.clock) < window_start + INTERVAL 1 HOUR
