WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY sock_id ORDER BY ts) + INTERVAL 60 SECOND AS starts
    FROM valid_orders
    WHERE lane = 'sale'
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sock_id ORDER BY ts) AS run FROM marked)
SELECT sock_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_sales, sum(amount) AS revenue
FROM numbered
GROUP BY sock_id, run
HAVING count(*) >= 3
