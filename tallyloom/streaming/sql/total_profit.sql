SELECT count(*) AS n_pairs, sum(profit) AS profit FROM pairs HAVING count(*) > 0
