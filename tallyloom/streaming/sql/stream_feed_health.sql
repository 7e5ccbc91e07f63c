SELECT lane, date_trunc('hour', ts) AS window_start, count(*) AS n_records, count(reason) AS n_invalid,
    count(reason) / count(*) AS invalid_share
FROM order_records
GROUP BY ALL
