SELECT lane, sock_id, record_id, ts, supplier_id, supplier_name, sock_type, buy_price
FROM catalog_messages
WHERE valid
QUALIFY record_id = max(record_id) OVER (PARTITION BY lane, sock_id)
