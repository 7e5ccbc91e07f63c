SELECT sock_type, count(*) AS n_pairs, sum(profit) AS profit
FROM pairs
GROUP BY sock_type
ORDER BY 3 DESC, sock_type
LIMIT 1
