WITH hourly AS (
    SELECT date_trunc('hour', ts) AS window_start, sum(amount) AS revenue
    FROM valid_orders
    WHERE lane = 'sale'
    GROUP BY 1
),
compared AS (
    SELECT *, median(revenue::DECIMAL(38, 3)) OVER (PARTITION BY isodow(window_start), hour(window_start)) AS usual
    FROM hourly
)
SELECT window_start, revenue, usual::DOUBLE AS usual_revenue, if(revenue >= 2 * usual, 'high', 'low') AS direction
FROM compared
WHERE usual > 0 AND (revenue >= 2 * usual OR 2 * revenue <= usual)
