WITH members AS (
    SELECT 'sale' AS lane, sale_record_id AS record_id, pair_no FROM pairs
    UNION ALL
    SELECT 'purchase', purchase_record_id, pair_no FROM pairs
),
counted AS (
    SELECT lane, record_id, amount, count(pair_no) AS n_partners
    FROM valid_orders
    LEFT JOIN members USING (lane, record_id)
    GROUP BY ALL
)
SELECT lane, n_partners, count(*) AS n_orders, sum(amount) AS amount, sum(amount * n_partners) AS counted_amount
FROM counted
GROUP BY ALL
