SELECT ['type_supplier', 'type', 'supplier', 'all'][grouping(sock_type, supplier_id) + 1] AS grouped_by,
    sock_type, supplier_id,
    coalesce(sum(amount) FILTER (lane = 'sale'), 0) AS revenue,
    coalesce(sum(amount) FILTER (lane = 'purchase'), 0) AS expenses,
    coalesce(sum(amount) FILTER (lane = 'pair'), 0) AS profit
FROM (
    SELECT lane, sock_type, supplier_id, amount FROM valid_orders
    UNION ALL
    SELECT 'pair', sock_type, supplier_id, profit FROM pairs
)
GROUP BY CUBE (sock_type, supplier_id)
HAVING count(*) > 0
