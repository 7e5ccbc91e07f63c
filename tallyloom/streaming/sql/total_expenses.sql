SELECT count(*) AS n_purchases, sum(amount) AS expenses FROM valid_orders WHERE lane = 'purchase' HAVING count(*) > 0
