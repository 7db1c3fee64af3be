-- uses: csv_records
WITH added AS (
    SELECT cell[2] AS item_code, count(DISTINCT cell[1]) AS receipts,
           sum(number[3]::DECIMAL(18, 3))::DECIMAL(28, 3) AS added
    FROM csv_records
    WHERE file_kind = 'putaway_lines' AND cell[2] IS NOT NULL AND number[3] IS NOT NULL
      AND cell[1] IN (SELECT cell[1] FROM csv_records WHERE file_kind = 'putaway_receipts')
    GROUP BY ALL
)
SELECT a.item_code, if(b.doc_name IS NULL, 'no_bin', 'posted') AS status, receipts, added,
       if(b.doc_name IS NULL, NULL, coalesce(sk_in_shelf, 0)) AS shelf_before,
       (shelf_before + added)::DECIMAL(28, 3) AS shelf_after
FROM added a LEFT JOIN bins b ON b.item_code = a.item_code AND b.warehouse = 'PICK-A'
