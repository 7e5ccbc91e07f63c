SELECT record_id, ts, lane, valid, sock_id, supplier_id, supplier_name, sock_type, buy_price FROM catalog_messages
