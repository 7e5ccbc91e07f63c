WITH RECURSIVE used AS (
    SELECT supplier_id, supplier_name FROM valid_orders UNION SELECT supplier_id, supplier_name FROM suppliers
),
links AS (
    SELECT a.supplier_id AS source, b.supplier_id AS target
    FROM used a
    JOIN used b ON a.supplier_name = b.supplier_name AND a.supplier_name <> ''
),
reach AS (
    SELECT supplier_id, supplier_id AS other FROM used
    UNION
    SELECT supplier_id, target FROM reach JOIN links ON source = other
)
SELECT supplier_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY supplier_id
