WITH judged AS (
    SELECT *,
        CASE
            WHEN sock_type IS NULL OR buy_price IS NULL OR supplier_id IS NULL THEN 'missing_value'
            WHEN length(sock_type) > 512 THEN 'type_too_long'
            WHEN supplier_id NOT IN (SELECT supplier_id FROM suppliers) THEN 'unknown_supplier'
            ELSE 'inserted'
        END AS status
    FROM sock_inserts
)
SELECT *,
    CASE WHEN status = 'inserted' THEN (SELECT coalesce(max(sock_id), 0) FROM socks)
        + row_number() OVER (PARTITION BY status ORDER BY request_id, supplier_id, sock_type, buy_price)
    END AS sock_id
FROM judged
