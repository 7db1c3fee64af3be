-- uses: csv_records
WITH ordered AS (
    SELECT unnest(CASE WHEN json_valid(cell[1]) THEN cell[1] ->> '$.*.M.itemRequest.S' END) AS doc_name
    FROM csv_records
    WHERE file_kind = 'order_export'
)
SELECT doc_name, creation, destination, product_code, picking_status
FROM item_requests ANTI JOIN ordered USING (doc_name)
