SELECT lane, record_id, ts, sock_id, supplier_id, supplier_name, sock_type, price, quantity FROM valid_orders
