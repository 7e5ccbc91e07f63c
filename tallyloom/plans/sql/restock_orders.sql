WITH moves AS (
    SELECT *, if(lane = 'sale', -1, 1) * quantity::BIGINT AS change,
        sum(change) OVER (PARTITION BY sock_id ORDER BY ts, lane, record_id) AS balance,
        max(ts) FILTER (lane = 'sale') OVER () AS latest
    FROM valid_orders
),
levels AS (
    SELECT sock_id, (sum(change) - least(min(balance), 0))::BIGINT AS stock,
        (sum(quantity) FILTER (lane = 'sale' AND ts > latest - INTERVAL 28 DAYS))::BIGINT AS recent_units
    FROM moves
    GROUP BY sock_id
),
wanted AS (
    SELECT sock_id, supplier_id, stock, recent_units, ceil(recent_units / 4)::BIGINT - stock AS quantity,
        (round(buy_price::DOUBLE * 100)::BIGINT * 0.01)::DECIMAL(18, 2) AS price
    FROM socks JOIN suppliers USING (supplier_id) JOIN levels USING (sock_id)
    WHERE buy_price > 0 AND buy_price < 1000000
)
SELECT *, price::DECIMAL(38, 2) * quantity AS amount FROM wanted WHERE quantity > 0
