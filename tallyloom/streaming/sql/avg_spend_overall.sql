WITH totals AS (
    SELECT sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_spend,
        nullif(total_quantity, 0) AS divisor,
        sign(total_spend) * sign(divisor)
            * ((abs(total_spend * 200)::HUGEINT + abs(divisor)) // (2 * abs(divisor))) AS cents
    FROM valid_orders
    WHERE lane = 'purchase'
    HAVING count(*) > 0
)
SELECT total_quantity, total_spend, total_spend::DOUBLE / divisor AS avg_unit_price,
    'Preco medio de um par de meias: ' || cents::DECIMAL(34, 0) * 0.01 || '€' AS message
FROM totals
