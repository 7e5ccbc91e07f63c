WITH numbered AS (
    SELECT *, sum(quantity) OVER (PARTITION BY lane, sock_id ORDER BY ts, record_id)::BIGINT AS last_unit
    FROM valid_orders
    WHERE quantity > 0
),
covers AS (
    SELECT s.record_id, p.price,
        least(s.last_unit, p.last_unit) - greatest(s.last_unit - s.quantity, p.last_unit - p.quantity) AS units
    FROM numbered s
    JOIN numbered p ON s.sock_id = p.sock_id
    WHERE s.lane = 'sale' AND p.lane = 'purchase' AND units > 0
)
SELECT s.record_id, s.sock_id, s.amount AS revenue, coalesce(sum(units), 0)::BIGINT AS covered_quantity,
    coalesce(sum(c.price::DECIMAL(38, 2) * units), 0) AS cost
FROM numbered s
LEFT JOIN covers c ON c.record_id = s.record_id
WHERE s.lane = 'sale'
GROUP BY ALL
