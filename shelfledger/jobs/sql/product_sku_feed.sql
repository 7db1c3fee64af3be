-- uses: live_products, live_variants
WITH barcodes AS (
    SELECT product_id AS id, string_agg(coalesce(barcode, ''), ',' ORDER BY seq) AS joined
    FROM (SELECT product_id, barcode, min(seq) AS seq FROM live_variants GROUP BY ALL)
    GROUP BY ALL
)
SELECT id AS sku_code, name AS sku_desc, 1 AS threshold_quantity, coalesce(joined, '') AS ean_number,
       'Scanable' AS scan_picking
FROM live_products LEFT JOIN barcodes USING (id)
