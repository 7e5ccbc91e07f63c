WITH offers AS (
    SELECT *, round(buy_price::DOUBLE::DECIMAL(38, 20), 2)::DECIMAL(18, 2) AS best_price
    FROM socks
    JOIN suppliers USING (supplier_id)
    WHERE buy_price > 0 AND buy_price < 1000000
),
best AS (
    SELECT sock_type, count(*) OVER (PARTITION BY sock_type) AS n_offers,
        sock_id, supplier_id, supplier_name, best_price
    FROM offers
    QUALIFY row_number() OVER (PARTITION BY sock_type ORDER BY best_price, sock_id) = 1
)
SELECT best.*, coalesce(sum((o.price::DECIMAL(38, 2) - best_price) * o.quantity), 0) AS savings
FROM best
LEFT JOIN valid_orders o
    ON o.lane = 'purchase' AND o.sock_type = best.sock_type AND o.price > best_price AND o.quantity > 0
GROUP BY ALL
