SELECT sale_record_id, purchase_record_id, pair_ts, profit, sum(profit) OVER (ORDER BY pair_no) AS running_profit
FROM pairs
