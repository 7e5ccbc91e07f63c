SELECT sock_id::VARCHAR AS id, supplier_name, sock_type, amount::DOUBLE AS sale
FROM valid_orders
WHERE lane = 'sale'
QUALIFY record_id = max(record_id) OVER (PARTITION BY sock_id)
