SELECT lane, record_id, ts,
    concat_ws(
        ';', sock_id, supplier_id, supplier_name, sock_type,
        CASE lane WHEN 'sale' THEN price::VARCHAR ELSE regexp_replace(price::VARCHAR, '0$', '') END,
        quantity
    ) AS line
FROM valid_orders
