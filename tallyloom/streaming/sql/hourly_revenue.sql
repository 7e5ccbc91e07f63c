SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
    count(*) AS n_sales, sum(amount) AS revenue
FROM valid_orders
WHERE lane = 'sale' AND clock < window_end
GROUP BY ALL
