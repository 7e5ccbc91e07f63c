SELECT lane, ts::DATE AS order_date, count(*) AS n_orders, count(*) FILTER (resent) AS n_resent, sum(amount) AS amount,
    coalesce(sum(amount) FILTER (resent), 0) AS resent_amount
FROM (SELECT *, record_id > min(record_id) OVER (PARTITION BY lane, ts, line) AS resent FROM valid_orders)
GROUP BY 1, 2
