-- Accepted records of replenishment files.
-- uses: csv_records
SELECT seq, cell[1] AS store, cell[2] AS order_id, cell[3] AS product_id, number[4]::DECIMAL(18, 3) AS quantity
FROM csv_records
WHERE file_kind = 'order_items' AND cell[1] || cell[2] || cell[3] || number[4] IS NOT NULL
