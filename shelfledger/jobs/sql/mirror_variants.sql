-- uses: source_variants, live_variants, live_products
WITH compared AS (
    SELECT s.*, v.id AS variant_id, p.id AS product_id, v.product_id AS old_product_id,
           if(s.barcode IS DISTINCT FROM v.barcode, ['barcode'], [])
           || if(s.bundle_qty IS DISTINCT FROM v.bundle_qty, ['bundleQty'], [])
           || if(s.max_qty IS DISTINCT FROM v.max_qty, ['maxQty'], [])
           || if(s.mrp IS DISTINCT FROM v.mrp, ['mrp'], [])
           || if(s.picking_category IS DISTINCT FROM v.picking_category, ['pickingCategory'], [])
           || if(p.id IS DISTINCT FROM v.product_id, ['productId'], [])
           || if(s.selling_price IS DISTINCT FROM v.selling_price, ['sellingPrice'], []) AS differing,
           CASE WHEN p.id IS NULL THEN 'reject' WHEN v.id IS NULL THEN 'create' ELSE 'update' END AS action
    FROM source_variants s
    LEFT JOIN live_products p ON p.erp_id = s.alias AND p.is_last
    LEFT JOIN live_variants v ON v.erp_id = s.erp_id AND v.is_last
)
SELECT erp_id, action, if(action = 'update', differing, []) AS changed, variant_id, product_id, old_product_id,
       barcode, mrp, selling_price, bundle_qty, max_qty, picking_category
FROM compared
WHERE action <> 'update' OR len(differing) > 0
