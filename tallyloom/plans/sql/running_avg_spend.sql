SELECT record_id, sock_type,
    (sum(amount) OVER of_type)::DOUBLE / nullif(sum(quantity) OVER of_type, 0) AS type_avg_unit_price,
    (sum(amount) OVER overall)::DOUBLE / nullif(sum(quantity) OVER overall, 0) AS overall_avg_unit_price
FROM valid_orders
WHERE lane = 'purchase'
WINDOW of_type AS (PARTITION BY sock_type ORDER BY record_id), overall AS (ORDER BY record_id)
