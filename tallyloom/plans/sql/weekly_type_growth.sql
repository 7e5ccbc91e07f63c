WITH weekly AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, sock_type, sum(amount) AS revenue
    FROM valid_orders
    WHERE lane = 'sale'
    GROUP BY ALL
),
shared AS (SELECT *, sum(revenue) OVER (PARTITION BY week_start) AS whole FROM weekly)
SELECT w.week_start, w.sock_type, w.revenue, b.revenue AS previous_revenue,
    CASE WHEN b.revenue > 0 THEN (w.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE END AS growth,
    CASE WHEN w.whole > 0 THEN w.revenue::DOUBLE / w.whole::DOUBLE END AS week_share
FROM shared w
LEFT JOIN weekly b ON b.sock_type = w.sock_type AND b.week_start = w.week_start - 7
