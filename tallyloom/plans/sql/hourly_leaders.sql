WITH types AS (
    SELECT date_trunc('hour', pair_ts) AS window_start, sock_type, sum(profit) AS type_profit
    FROM pairs
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY type_profit DESC, sock_type) = 1
),
sellers AS (
    SELECT date_trunc('hour', pair_ts) AS window_start, supplier_id, sum(profit) AS supplier_profit
    FROM pairs
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY supplier_profit DESC, supplier_id) = 1
)
SELECT * FROM types JOIN sellers USING (window_start)
