SELECT record_id, sock_id, amount AS revenue,
    supplier_name || '-' || sock_type || '[' || sock_id || '] teve uma venda no valor de ' || amount || '€' AS message
FROM valid_orders
WHERE lane = 'sale'
