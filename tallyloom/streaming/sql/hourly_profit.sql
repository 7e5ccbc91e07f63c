SELECT date_trunc('hour', pair_ts) AS window_start, date_trunc('hour', pair_ts) + INTERVAL 1 HOUR AS window_end,
    count(*) AS n_pairs, sum(profit) AS profit
FROM pairs
WHERE sale.clock < window_end AND purchase.clock < window_end
GROUP BY ALL
