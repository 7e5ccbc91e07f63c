WITH earners AS (
    SELECT sock_id, sum(amount) AS revenue FROM valid_orders WHERE lane = 'sale' GROUP BY sock_id HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS total
    FROM earners
    WINDOW best AS (ORDER BY revenue DESC, sock_id)
)
SELECT sock_id, revenue, place, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
        WHEN (so_far - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
