WITH parsed AS (SELECT *, (CASE WHEN json_valid(message) THEN message END)::JSON -> 'payload' AS p FROM catalog_topic),
judged AS (
    SELECT *,
        coalesce(
            json_type(p, 'name') = 'VARCHAR' AND json_type(p, 'type') = 'VARCHAR'
            AND json_type(p, 'id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(p ->> 'id' AS BIGINT) IS NOT NULL
            AND json_type(p, 'supplier_id') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(p ->> 'supplier_id' AS BIGINT) IS NOT NULL
            AND json_type(p, 'buy_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND TRY_CAST(p ->> 'buy_price' AS DECIMAL(18, 2)) IS NOT NULL,
            false
        ) AS valid
    FROM parsed
)
SELECT record_id, ts, lane, valid,
    CASE WHEN valid THEN (p ->> 'id')::BIGINT END AS sock_id,
    CASE WHEN valid THEN (p ->> 'supplier_id')::BIGINT END AS supplier_id,
    CASE WHEN valid THEN p ->> 'name' END AS supplier_name,
    CASE WHEN valid THEN p ->> 'type' END AS sock_type,
    CASE WHEN valid THEN (p ->> 'buy_price')::DECIMAL(18, 2) END AS buy_price
FROM judged
