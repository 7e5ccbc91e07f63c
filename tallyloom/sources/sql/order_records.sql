WITH records AS (
    SELECT 'sale' AS lane, record_id, ts, line FROM sale_topic
    UNION ALL
    SELECT 'purchase', record_id, ts, line FROM purchase_topic
),
split AS (SELECT *, string_split(rtrim(line, ';'), ';') AS f FROM records),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS sock_id,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS supplier_id,
        f[3] AS supplier_name,
        f[4] AS sock_type,
        CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?')
            THEN TRY_CAST(round(TRY_CAST(f[5] AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2)) END AS price,
        CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS quantity
    FROM split
)
SELECT * EXCLUDE (f),
    CASE
        WHEN line IS NULL THEN 'no_line'
        WHEN len(f) <> 6 THEN 'field_count'
        WHEN sock_id IS NULL THEN 'sock_id'
        WHEN supplier_id IS NULL THEN 'supplier_id'
        WHEN price IS NULL THEN 'price'
        WHEN quantity IS NULL THEN 'quantity'
    END AS reason
FROM typed
