SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) FILTER (lane = 'sale') AS n_sales,
    coalesce(sum(amount) FILTER (lane = 'sale'), 0) AS revenue,
    count(*) FILTER (lane = 'purchase') AS n_purchases,
    coalesce(sum(amount) FILTER (lane = 'purchase'), 0) AS expenses
FROM (
    SELECT lane, amount, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(5 * unnest(range(12))) AS window_start
    FROM valid_orders
)
GROUP BY window_start
