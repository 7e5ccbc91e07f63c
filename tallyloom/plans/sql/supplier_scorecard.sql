WITH cards AS (
    SELECT supplier_id, supplier_name,
        (SELECT count(*) FROM socks WHERE supplier_id = u.supplier_id) AS n_socks,
        (SELECT count(DISTINCT sock_id) FROM valid_orders WHERE supplier_id = u.supplier_id AND lane = 'sale')
            AS n_socks_sold,
        coalesce((SELECT sum(amount) FROM valid_orders WHERE supplier_id = u.supplier_id AND lane = 'sale'), 0)
            AS revenue,
        coalesce((SELECT sum(amount) FROM valid_orders WHERE supplier_id = u.supplier_id AND lane = 'purchase'), 0)
            AS expenses,
        coalesce((SELECT sum(profit) FROM pairs WHERE supplier_id = u.supplier_id), 0) AS profit
    FROM suppliers u
)
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank FROM cards
