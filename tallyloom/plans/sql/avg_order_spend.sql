SELECT if(grouping(sock_type) = 1, 'all', 'type') AS grouped_by, sock_type, count(*) AS n_purchases,
    sum(amount) AS total_spend, sum(amount)::DOUBLE / count(*) AS avg_order_spend
FROM valid_orders
WHERE lane = 'purchase'
GROUP BY ROLLUP (sock_type)
HAVING count(*) > 0
