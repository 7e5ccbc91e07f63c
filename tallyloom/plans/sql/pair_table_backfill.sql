SELECT sale_record_id, purchase_record_id, sock_id, pair_ts,
    sale.ts AS sale_ts, sale.supplier_id AS sale_supplier_id, sale.supplier_name AS sale_supplier_name,
    sale.sock_type AS sale_sock_type, sale.price AS sale_price, sale.quantity AS sale_quantity,
    purchase.ts AS purchase_ts, purchase.supplier_id AS purchase_supplier_id,
    purchase.supplier_name AS purchase_supplier_name, purchase.sock_type AS purchase_sock_type,
    purchase.price AS purchase_price, purchase.quantity AS purchase_quantity
FROM pairs
