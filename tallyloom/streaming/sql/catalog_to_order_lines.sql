SELECT record_id, lane,
    concat_ws(
        ';', sock_id, supplier_id, supplier_name, sock_type,
        CASE lane WHEN 'sale' THEN round(buy_price::DECIMAL(30, 2) * 1.25, 2)::VARCHAR
            ELSE regexp_replace(buy_price::VARCHAR, '0$', '') END,
        1
    ) AS line
FROM catalog_messages
WHERE valid AND lane IN ('sale', 'purchase')
