WITH weekly AS (
    SELECT lane, sock_id, date_trunc('week', ts)::DATE AS week_start, sum(quantity) AS q, sum(amount) AS a
    FROM valid_orders
    GROUP BY ALL
),
previous AS (SELECT lane, sock_id, week_start + 7 AS week_start, q AS q0, a AS a0 FROM weekly),
compared AS (
    SELECT *, CASE WHEN q > 0 AND q0 > 0 THEN (q - q0) * (a0 * 100)::HUGEINT END AS scaled,
        (sign(scaled) * ((2 * abs(scaled) + q0) // (2 * q0)))::DECIMAL(36, 0) * 0.01 AS volume
    FROM weekly FULL JOIN previous USING (lane, sock_id, week_start)
)
SELECT lane, week_start, sum(a0) AS previous_amount, sum(a) AS amount, coalesce(sum(volume), 0) AS volume_effect,
    coalesce(sum(a - a0 - volume), 0) AS price_effect,
    coalesce(sum(coalesce(a, 0) - coalesce(a0, 0)) FILTER (volume IS NULL), 0) AS assortment_effect
FROM compared
GROUP BY lane, week_start
HAVING count(a) > 0 AND count(a0) > 0
