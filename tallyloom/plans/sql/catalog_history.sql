WITH marked AS (
    SELECT *,
        (supplier_id, supplier_name, sock_type, buy_price) IS DISTINCT FROM
            lag((supplier_id, supplier_name, sock_type, buy_price)) OVER (PARTITION BY sock_id ORDER BY ts, record_id)
            AS starts
    FROM catalog_messages
    WHERE valid
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sock_id ORDER BY ts, record_id) AS version_no FROM marked
)
SELECT sock_id, version_no, supplier_id, supplier_name, sock_type, buy_price, min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY sock_id ORDER BY version_no) AS valid_to, count(*) AS n_messages
FROM numbered
GROUP BY sock_id, version_no, supplier_id, supplier_name, sock_type, buy_price
