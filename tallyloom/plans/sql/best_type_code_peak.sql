WITH best AS (
    SELECT type_code, sock_type, sum(profit) OVER (PARTITION BY type_code ORDER BY pair_no) AS balance
    FROM pairs
    JOIN type_codes USING (sock_type)
    ORDER BY balance DESC, pair_no
    LIMIT 1
)
SELECT if(balance > 0, type_code, NULL) AS type_code, if(balance > 0, sock_type, 'a') AS sock_type,
    greatest(balance, 0) AS peak_profit
FROM best
