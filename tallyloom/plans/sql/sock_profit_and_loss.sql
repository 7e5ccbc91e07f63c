SELECT sock_id,
    coalesce(sum(quantity) FILTER (lane = 'sale'), 0)::BIGINT AS units_sold,
    coalesce(sum(amount) FILTER (lane = 'sale'), 0) AS revenue,
    coalesce(sum(quantity) FILTER (lane = 'purchase'), 0)::BIGINT AS units_bought,
    coalesce(sum(amount) FILTER (lane = 'purchase'), 0) AS expenses,
    revenue - expenses AS cash_result,
    coalesce(sum(amount) FILTER (lane = 'pair'), 0) AS pair_profit
FROM (SELECT lane, sock_id, quantity, amount FROM valid_orders UNION ALL SELECT 'pair', sock_id, 0, profit FROM pairs)
GROUP BY sock_id
