SELECT sale_record_id, purchase_record_id, sock_id, pair_ts, profit,
    supplier_name || '-' || sock_type || '[' || sock_id || '] teve um lucro de  : ' || profit || '€' AS message
FROM pairs
