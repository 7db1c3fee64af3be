-- uses: live_variants
SELECT nullif(erp_id, '') AS item_code, nullif(product_id, '') AS product_id, id AS variant_id FROM live_variants
