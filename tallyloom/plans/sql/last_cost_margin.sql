WITH costs AS (
    SELECT * FROM valid_orders
    WHERE lane = 'purchase'
    QUALIFY record_id = max(record_id) OVER (PARTITION BY sock_id, ts)
)
SELECT s.record_id, s.sock_id, p.record_id AS purchase_record_id, p.price AS unit_cost,
    (s.price::DECIMAL(38, 2) - p.price) * s.quantity AS margin
FROM (SELECT * FROM valid_orders WHERE lane = 'sale') s
ASOF LEFT JOIN costs p ON s.sock_id = p.sock_id AND s.ts >= p.ts
