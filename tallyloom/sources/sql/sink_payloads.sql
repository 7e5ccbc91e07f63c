SELECT record_id, p ->> 'id' AS id, p ->> 'name' AS supplier_name, p ->> 'type' AS sock_type,
    TRY_CAST(p ->> 'sale' AS DOUBLE) AS sale
FROM (SELECT *, (CASE WHEN json_valid(message) THEN message END)::JSON -> 'payload' AS p FROM sink_topic)
WHERE json_type(p, 'id') = 'VARCHAR' AND json_type(p, 'name') = 'VARCHAR' AND json_type(p, 'type') = 'VARCHAR'
    AND json_type(p, 'sale') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
