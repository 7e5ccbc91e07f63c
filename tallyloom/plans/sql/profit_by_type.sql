SELECT sock_type, count(*) AS n_pairs, sum(sale.amount) AS sales_value, sum(purchase.amount) AS purchase_value,
    sum(profit) AS profit
FROM pairs
GROUP BY sock_type
