SELECT type_code, arg_max(sock_type, record_id) AS sock_type, count(DISTINCT sock_type) AS n_types,
    sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_spend,
    sum(amount)::DOUBLE / nullif(sum(quantity), 0) AS avg_unit_price
FROM valid_orders
JOIN type_codes USING (sock_type)
WHERE lane = 'purchase'
GROUP BY type_code
