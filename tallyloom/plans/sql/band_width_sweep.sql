WITH near AS (
    SELECT s.record_id, abs(epoch_us(s.ts) - epoch_us(p.ts)) AS distance, s.amount - p.amount AS profit
    FROM valid_orders s
    JOIN valid_orders p ON s.sock_id = p.sock_id
    WHERE s.lane = 'sale' AND p.lane = 'purchase' AND distance <= 3600000000
)
SELECT band_seconds, count(record_id) AS n_pairs, count(DISTINCT record_id) AS n_sales_paired,
    coalesce(sum(profit), 0) AS profit
FROM (VALUES (5), (60), (600), (3600)) bands(band_seconds)
LEFT JOIN near ON distance <= band_seconds::BIGINT * 1000000
GROUP BY band_seconds
