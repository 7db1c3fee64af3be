-- uses: csv_records
WITH issues AS (
    SELECT cell[1] AS name, cell[2] AS raised_by, cell[3] AS product_id, cell[4] AS subject
    FROM csv_records
    WHERE file_kind = 'issues' AND cell[1] IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY name)
), barcodes AS (
    SELECT product_id_sp AS product_id, nullif(variant_of, '') AS barcode FROM item_master
    QUALIFY item_code = min(item_code) OVER (PARTITION BY product_id_sp)
), checked AS (
    SELECT *, '[' || barcode || '] ' AS prefix,
           coalesce(raised_by = 'app@stores.example' AND NOT starts_with(coalesce(subject, ''), prefix), false)
           AND NOT EXISTS (SELECT 1 FROM csv_records WHERE file_kind = 'done_issues' AND cell[1] = name) AS tagged
    FROM issues LEFT JOIN barcodes USING (product_id)
)
SELECT name, barcode, if(tagged, concat(prefix, subject), subject) AS subject, tagged FROM checked
