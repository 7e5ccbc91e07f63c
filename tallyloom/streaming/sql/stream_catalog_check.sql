SELECT o.record_id, o.sock_id, k.supplier_id AS catalog_supplier_id, u.supplier_name AS catalog_supplier_name,
    k.sock_type AS catalog_type, k.buy_price,
    CASE
        WHEN k.sock_id IS NULL THEN 'unknown_sock'
        WHEN o.supplier_id <> k.supplier_id THEN 'other_supplier'
        WHEN o.sock_type <> k.sock_type THEN 'other_type'
        ELSE 'ok'
    END AS status
FROM valid_orders o
LEFT JOIN socks k ON k.sock_id = o.sock_id
LEFT JOIN suppliers u ON u.supplier_id = k.supplier_id
WHERE lane = 'sale'
