WITH supplier_uses AS (
    SELECT 'socks' AS origin, supplier_id FROM socks
    UNION ALL SELECT 'sock_inserts', supplier_id FROM sock_inserts WHERE supplier_id IS NOT NULL
    UNION ALL SELECT lane, supplier_id FROM valid_orders
)
SELECT origin || '.supplier_id' AS check_name, supplier_id AS missing_id, count(*) AS n_rows
FROM supplier_uses
WHERE supplier_id NOT IN (SELECT supplier_id FROM suppliers)
GROUP BY ALL
UNION ALL
SELECT lane || '.sock_id', sock_id, count(*)
FROM valid_orders
WHERE sock_id NOT IN (SELECT sock_id FROM socks)
GROUP BY ALL
