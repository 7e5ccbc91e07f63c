WITH best AS (
    SELECT supplier_id, supplier_name, sum(profit) OVER (PARTITION BY supplier_id ORDER BY pair_no) AS balance
    FROM pairs
    ORDER BY balance DESC, pair_no
    LIMIT 1
)
SELECT *, 'Supplier gerando mais lucro ' || supplier_name || ': ' || peak_profit || '€' AS message
FROM (
    SELECT if(balance > 0, supplier_id, NULL) AS supplier_id, if(balance > 0, supplier_name, 'a') AS supplier_name,
        greatest(balance, 0) AS peak_profit
    FROM best
)
