WITH expected AS (
    SELECT sock_id::VARCHAR AS id, supplier_name, sock_type, amount
    FROM valid_orders
    WHERE lane = 'sale'
    QUALIFY record_id = max(record_id) OVER (PARTITION BY sock_id)
)
SELECT id, CASE WHEN s.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'unexplained' ELSE 'stale' END AS finding,
    s.sale AS stored_sale, e.amount AS expected_sale
FROM expected e
FULL JOIN stored_sales s USING (id)
WHERE (e.supplier_name = s.supplier_name AND e.sock_type = s.sock_type AND abs(s.sale - e.amount::DOUBLE) < 0.005)
    IS NOT TRUE
