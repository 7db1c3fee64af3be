-- uses: csv_records
WITH updates AS (
    SELECT cell[1] AS product_code, cell[2] AS category FROM csv_records WHERE file_kind = 'category_updates'
    QUALIFY seq = max(seq) OVER (PARTITION BY product_code)
)
SELECT doc_name, product_code, r.tr_category AS old_category, category AS tr_category
FROM item_requests r JOIN updates USING (product_code)
WHERE picking_status = 'Picking Requested' AND picklist_name IS NULL
