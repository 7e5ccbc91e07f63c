SELECT date_trunc('hour', ts) AS window_start,
    count(*) FILTER (lane = 'sale') AS n_sales,
    coalesce(sum(amount) FILTER (lane = 'sale'), 0) AS revenue,
    count(*) FILTER (lane = 'purchase') AS n_purchases,
    coalesce(sum(amount) FILTER (lane = 'purchase'), 0) AS expenses,
    count(*) FILTER (lane = 'pair') AS n_pairs,
    coalesce(sum(amount) FILTER (lane = 'pair'), 0) AS profit
FROM (SELECT lane, ts, amount FROM valid_orders UNION ALL SELECT 'pair', pair_ts, profit FROM pairs)
GROUP BY 1
