WITH best AS (
    SELECT sock_type, sum(profit) OVER (PARTITION BY sock_type ORDER BY pair_no) AS balance
    FROM pairs
    ORDER BY balance DESC, pair_no
    LIMIT 1
)
SELECT *, 'Tipo mais lucrativo ' || sock_type || ': ' || peak_profit || '€' AS message
FROM (SELECT if(balance > 0, sock_type, 'a') AS sock_type, greatest(balance, 0) AS peak_profit FROM best)
