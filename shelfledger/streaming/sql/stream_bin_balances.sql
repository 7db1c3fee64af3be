-- uses: stock_movement_ledger
SELECT warehouse, item_code, bucket, coalesce(amount, 0) AS opening, count(*) AS vouchers,
       sum(delta)::DECIMAL(28, 3) AS net_delta, (opening + net_delta)::DECIMAL(28, 3) AS balance
FROM stock_movement_ledger
JOIN (FROM bins UNPIVOT INCLUDE NULLS (amount FOR bucket IN (COLUMNS(* EXCLUDE (doc_name, warehouse, item_code)))))
     USING (warehouse, item_code, bucket)
GROUP BY warehouse, item_code, bucket, amount
