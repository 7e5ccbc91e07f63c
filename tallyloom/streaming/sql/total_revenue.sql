SELECT count(*) AS n_sales, sum(amount) AS revenue FROM valid_orders WHERE lane = 'sale' HAVING count(*) > 0
