WITH moves AS (
    SELECT sock_id, ts::DATE AS order_date, if(lane = 'sale', -1, 1) * quantity::BIGINT AS change,
        row_number() OVER (PARTITION BY sock_id ORDER BY ts, lane, record_id) AS step
    FROM valid_orders
),
balances AS (SELECT *, sum(change) OVER (PARTITION BY sock_id ORDER BY step) AS balance FROM moves),
stocks AS (SELECT *, balance - least(0, min(balance) OVER (PARTITION BY sock_id ORDER BY step)) AS stock FROM balances),
shorts AS (SELECT *, stock - lag(stock, 1, 0) OVER (PARTITION BY sock_id ORDER BY step) - change AS short FROM stocks)
SELECT sock_id, order_date, arg_max(stock, step)::BIGINT AS closing_stock, sum(short)::BIGINT AS short_units
FROM shorts
GROUP BY ALL
