WITH published AS (
    SELECT * FROM catalog_messages WHERE valid QUALIFY record_id = max(record_id) OVER (PARTITION BY sock_id)
),
compared AS (
    SELECT sock_id,
        CASE WHEN p.sock_id IS NULL THEN 'unpublished' WHEN c.sock_id IS NULL THEN 'removed' ELSE 'changed' END
            AS drift,
        p.supplier_id <> c.supplier_id AS supplier_changed,
        p.supplier_name <> c.supplier_name AS name_changed,
        p.sock_type <> c.sock_type AS type_changed,
        NOT abs(p.buy_price::DOUBLE - c.buy_price::DOUBLE) < 0.005 AS price_changed
    FROM published p
    FULL JOIN (SELECT * FROM socks JOIN suppliers USING (supplier_id)) c USING (sock_id)
)
SELECT * FROM compared WHERE drift <> 'changed' OR supplier_changed OR name_changed OR type_changed OR price_changed
