-- uses: live_products, live_variants
SELECT 'product_without_key' AS problem, id AS subject FROM live_products WHERE erp_id IS NULL OR erp_id = ''
UNION ALL SELECT 'variant_without_key', id FROM live_variants WHERE erp_id IS NULL OR erp_id = ''
UNION ALL SELECT 'duplicate_product', id FROM live_products WHERE erp_id <> '' AND NOT is_last
UNION ALL SELECT 'duplicate_variant', id FROM live_variants WHERE erp_id <> '' AND NOT is_last
UNION ALL SELECT 'empty_product', p.id FROM live_products p ANTI JOIN live_variants v ON v.product_id = p.id
UNION ALL SELECT 'orphan_variant', v.id FROM live_variants v ANTI JOIN live_products p ON v.product_id = p.id
UNION ALL SELECT 'unlinked_item', item_code FROM item_master SEMI JOIN live_variants ON erp_id = item_code
          WHERE variant_id_sp IS NULL OR variant_id_sp = ''
UNION ALL SELECT 'dangling_link', item_code FROM item_master ANTI JOIN live_variants ON id = variant_id_sp
          WHERE variant_id_sp <> ''
UNION ALL SELECT 'stale_link', item_code FROM item_master JOIN live_variants ON id = variant_id_sp
          WHERE variant_id_sp <> ''
            AND (erp_id IS DISTINCT FROM item_code OR product_id IS DISTINCT FROM product_id_sp)
