SELECT sale_record_id, purchase_record_id, sock_id, pair_ts, profit
FROM pairs
WHERE sale.clock <= sale.ts + INTERVAL 5 SECOND AND purchase.clock <= purchase.ts + INTERVAL 5 SECOND
