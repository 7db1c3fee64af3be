-- uses: live_products, live_variants
SELECT v.id AS sku_code, p.name AS sku_desc, 1 AS threshold_quantity, v.barcode AS ean_number, v.mrp, v.product_id
FROM live_variants v JOIN live_products p ON p.id = v.product_id
