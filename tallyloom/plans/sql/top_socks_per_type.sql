WITH weekly AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, sock_type, sock_id, sum(amount) AS revenue,
        sum(quantity)::BIGINT AS units_sold
    FROM valid_orders
    WHERE lane = 'sale'
    GROUP BY ALL
)
SELECT week_start, sock_type,
    row_number() OVER (PARTITION BY week_start, sock_type ORDER BY revenue DESC, sock_id)::INTEGER AS place,
    sock_id, revenue, units_sold
FROM weekly
QUALIFY place <= 3
