SELECT supplier_id, arg_max(supplier_name, pair_no) AS supplier_name, count(*) AS n_pairs,
    sum(sale.amount) AS sales_value, sum(profit) AS profit
FROM pairs
GROUP BY supplier_id
ORDER BY 5 DESC, supplier_id
LIMIT 1
