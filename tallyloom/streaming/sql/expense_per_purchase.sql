SELECT record_id, sock_id, amount AS expense,
    supplier_name || '-' || sock_type || '[' || sock_id || '] foi realizada uma compra no valor de '
        || amount || '€' AS message
FROM valid_orders
WHERE lane = 'purchase'
