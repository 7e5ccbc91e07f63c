SELECT sale_record_id, purchase_record_id, pair_ts, supplier_id, supplier_name, peak_profit
FROM (SELECT *, sum(profit) OVER (PARTITION BY supplier_id ORDER BY pair_no) AS peak_profit FROM pairs)
QUALIFY peak_profit
    > greatest(0, max(peak_profit) OVER (ORDER BY pair_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
