SELECT DISTINCT lane, ts, line, sock_id, amount FROM valid_orders
