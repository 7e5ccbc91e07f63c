SELECT count(*) FILTER (lane = 'sale') AS n_sales,
    count(*) FILTER (lane = 'purchase') AS n_purchases,
    (SELECT count(*) FROM pairs) AS n_pairs,
    coalesce(sum(amount) FILTER (lane = 'sale'), 0) AS revenue,
    coalesce(sum(amount) FILTER (lane = 'purchase'), 0) AS expenses,
    (SELECT coalesce(sum(profit), 0) FROM pairs) AS profit,
    expenses::DOUBLE / nullif(sum(quantity) FILTER (lane = 'purchase'), 0) AS avg_unit_price,
    count(DISTINCT sock_type) FILTER (lane = 'purchase') AS n_types,
    count(DISTINCT sock_id) FILTER (lane = 'sale') AS n_stored_socks
FROM valid_orders
