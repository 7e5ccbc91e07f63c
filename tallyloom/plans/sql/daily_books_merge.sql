SELECT ts::DATE AS order_date, sock_id,
    coalesce(sum(quantity) FILTER (lane = 'sale'), 0)::BIGINT AS units_sold,
    coalesce(sum(amount) FILTER (lane = 'sale'), 0) AS revenue,
    coalesce(sum(quantity) FILTER (lane = 'purchase'), 0)::BIGINT AS units_bought,
    coalesce(sum(amount) FILTER (lane = 'purchase'), 0) AS expenses
FROM valid_orders
GROUP BY 1, 2
