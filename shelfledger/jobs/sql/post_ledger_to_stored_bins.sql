-- uses: stock_movement_ledger
SELECT doc_name, warehouse, item_code, bucket, old_qty, (coalesce(old_qty, 0) + sum(delta))::DECIMAL(18, 3) AS new_qty
FROM (FROM bins UNPIVOT INCLUDE NULLS (old_qty FOR bucket IN (COLUMNS(* EXCLUDE (doc_name, warehouse, item_code)))))
JOIN stock_movement_ledger USING (warehouse, item_code, bucket)
GROUP BY doc_name, warehouse, item_code, bucket, old_qty
HAVING new_qty IS DISTINCT FROM old_qty
