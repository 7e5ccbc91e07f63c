WITH judged AS (
    SELECT *,
        CASE
            WHEN supplier_name IS NULL THEN 'missing_value'
            WHEN length(supplier_name) > 512 THEN 'name_too_long'
            ELSE 'inserted'
        END AS status
    FROM supplier_inserts
)
SELECT *,
    CASE WHEN status = 'inserted' THEN (SELECT coalesce(max(supplier_id), 0) FROM suppliers)
        + row_number() OVER (PARTITION BY status ORDER BY request_id, supplier_name)
    END AS supplier_id
FROM judged
