SELECT lane, record_id, ts, line, reason FROM order_records WHERE reason IS NOT NULL
