WITH latest AS (SELECT * FROM sink_payloads QUALIFY record_id = max(record_id) OVER (PARTITION BY id))
SELECT id, supplier_name, sock_type, sale,
    CASE WHEN id IN (SELECT id FROM stored_sales) THEN 'updated' ELSE 'inserted' END AS outcome
FROM latest
UNION ALL
SELECT id, supplier_name, sock_type, sale, 'kept' FROM stored_sales WHERE id NOT IN (SELECT id FROM latest)
