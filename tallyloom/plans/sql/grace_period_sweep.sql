SELECT lane, grace_seconds, count(*) AS n_orders, count(*) FILTER (late) AS n_dropped,
    coalesce(sum(amount) FILTER (late), 0) AS dropped_amount
FROM (
    SELECT *, clock >= date_trunc('hour', ts) + to_seconds(3600 + grace_seconds) AS late
    FROM (SELECT *, unnest([0, 60, 600, 3600, 86400]) AS grace_seconds FROM valid_orders)
)
GROUP BY ALL
