SELECT k.sock_id, k.sock_type, k.supplier_id, max(ts) FILTER (lane = 'sale') AS last_sale_ts,
    coalesce(sum(if(lane = 'sale', -1, 1) * quantity::BIGINT), 0)::BIGINT AS net_units
FROM socks k
LEFT JOIN valid_orders o ON o.sock_id = k.sock_id
GROUP BY ALL
HAVING last_sale_ts IS NULL OR last_sale_ts <= (SELECT max(ts) - INTERVAL 14 DAY FROM valid_orders WHERE lane = 'sale')
