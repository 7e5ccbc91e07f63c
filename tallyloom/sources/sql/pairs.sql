SELECT s AS sale, p AS purchase,
    s.record_id AS sale_record_id, p.record_id AS purchase_record_id,
    s.sock_id, s.supplier_id, s.supplier_name, s.sock_type,
    greatest(s.ts, p.ts) AS pair_ts,
    s.amount - p.amount AS profit,
    row_number() OVER (ORDER BY greatest(s.ts, p.ts), s.record_id, p.record_id) AS pair_no
FROM valid_orders s
JOIN valid_orders p ON s.sock_id = p.sock_id AND abs(epoch_us(s.ts) - epoch_us(p.ts)) <= 5000000
WHERE s.lane = 'sale' AND p.lane = 'purchase'
