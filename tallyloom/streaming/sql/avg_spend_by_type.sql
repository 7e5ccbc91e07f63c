WITH totals AS (
    SELECT sock_type, sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_spend,
        nullif(total_quantity, 0) AS divisor,
        sign(total_spend) * sign(divisor)
            * ((abs(total_spend * 200)::HUGEINT + abs(divisor)) // (2 * abs(divisor))) AS cents
    FROM valid_orders
    WHERE lane = 'purchase'
    GROUP BY sock_type
)
SELECT sock_type, total_quantity, total_spend, total_spend::DOUBLE / divisor AS avg_unit_price,
    'Tipo ' || sock_type || ' , preco medio : ' || cents::DECIMAL(34, 0) * 0.01 || '€' AS message
FROM totals
