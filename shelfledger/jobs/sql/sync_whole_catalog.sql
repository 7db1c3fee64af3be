-- uses: mirror_products, live_products, live_variants, source_variants
WITH parents AS (
    SELECT erp_id AS alias, id AS product_id FROM live_products WHERE is_last
    UNION ALL
    SELECT erp_id, product_id FROM mirror_products WHERE action = 'create'
), written AS (
    SELECT v.id AS stored_id,
           coalesce(v.id, left(sha256(to_json(['variant', s.erp_id])::VARCHAR), 32)) AS variant_id,
           p.product_id, s.erp_id, s.barcode, s.mrp, s.selling_price, s.bundle_qty, s.max_qty, s.picking_category,
           if(v.id IS NULL, 'create', 'update') AS action
    FROM source_variants s
    JOIN parents p USING (alias)
    LEFT JOIN live_variants v ON v.erp_id = s.erp_id AND v.is_last
    WHERE (p.product_id, s.barcode, s.mrp, s.selling_price, s.bundle_qty, s.max_qty, s.picking_category)
          IS DISTINCT FROM
          (v.product_id, v.barcode, v.mrp, v.selling_price, v.bundle_qty, v.max_qty, v.picking_category)
), variants AS (
    SELECT * FROM written
    UNION ALL
    SELECT id, id, product_id, erp_id, barcode, mrp, selling_price, bundle_qty, max_qty, picking_category, 'keep'
    FROM live_variants v ANTI JOIN written w ON w.stored_id = v.id
)
SELECT v.stored_id, v.variant_id, v.product_id, p.erp_id AS alias, v.* EXCLUDE (stored_id, variant_id, product_id)
FROM variants v LEFT JOIN mirror_products p ON p.product_id = v.product_id
