SELECT lane, record_id, ts, sock_id, amount
FROM valid_orders
WHERE CASE lane
    WHEN 'sale' THEN record_id NOT IN (SELECT sale_record_id FROM pairs)
    ELSE record_id NOT IN (SELECT purchase_record_id FROM pairs)
END
