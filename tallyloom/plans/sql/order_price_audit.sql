WITH published AS (
    SELECT * FROM catalog_messages WHERE valid QUALIFY record_id = max(record_id) OVER (PARTITION BY lane, sock_id, ts)
),
judged AS (
    SELECT o.lane, o.record_id, o.sock_id, o.price, c.buy_price AS catalog_price,
        CASE
            WHEN buy_price IS NULL THEN 'no_catalog_price'
            WHEN price < round(buy_price::DECIMAL(30, 2) * if(o.lane = 'sale', 1.01, 1.00), 2) THEN 'too_low'
            WHEN price > round(buy_price::DECIMAL(30, 2) * if(o.lane = 'sale', 1.50, 1.00), 2) THEN 'too_high'
        END AS finding
    FROM valid_orders o
    ASOF LEFT JOIN published c ON o.lane = c.lane AND o.sock_id = c.sock_id AND o.ts >= c.ts
)
SELECT * FROM judged WHERE finding IS NOT NULL
