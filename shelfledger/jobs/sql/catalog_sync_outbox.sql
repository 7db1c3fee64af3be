-- uses: product_requests, mirror_products, sync_whole_catalog, live_variants
WITH written AS (
    SELECT n.erp_id, n.action = 'create' AS creates, p.erp_id IS NOT NULL AS under_new_product,
           coalesce('new-product:' || p.erp_id, n.product_id) AS parent, o.product_id AS old_parent,
           coalesce(n.stored_id, 'new-variant:' || n.erp_id) AS own_id,
           [('barcode', to_json(n.barcode)::VARCHAR, n.barcode IS DISTINCT FROM o.barcode),
            ('bundleQty', n.bundle_qty::VARCHAR, n.bundle_qty IS DISTINCT FROM o.bundle_qty),
            ('erpId', to_json(n.erp_id)::VARCHAR, false),
            ('maxQty', n.max_qty::VARCHAR, n.max_qty IS DISTINCT FROM o.max_qty),
            ('mrp', rtrim(rtrim(n.mrp::VARCHAR, '0'), '.'), n.mrp IS DISTINCT FROM o.mrp),
            ('pickingCategory', to_json(n.picking_category)::VARCHAR,
             n.picking_category IS DISTINCT FROM o.picking_category),
            ('productId', to_json(parent)::VARCHAR, n.product_id IS DISTINCT FROM o.product_id),
            ('sellingPrice', rtrim(rtrim(n.selling_price::VARCHAR, '0'), '.'),
             n.selling_price IS DISTINCT FROM o.selling_price)] AS members
    FROM sync_whole_catalog n
    LEFT JOIN live_variants o ON o.id = n.stored_id AND o.erp_id = n.erp_id AND o.is_last
    LEFT JOIN mirror_products p ON p.product_id = n.product_id AND p.action = 'create'
    WHERE n.action <> 'keep'
)
SELECT 'product' AS entity, *, false AS held FROM product_requests
UNION ALL
SELECT 'variant', erp_id, if(creates, 'POST', 'PUT'),
       '/product/' || coalesce(old_parent, parent) || '/variant' || if(creates, '', '/' || own_id),
       '{' || array_to_string(['"' || m[1] || '":' || coalesce(m[2], 'null') FOR m IN members IF creates OR m[3]], ',')
           || '}',
       under_new_product
FROM written
UNION ALL
SELECT 'item', erp_id, 'PUT', '/api/resource/Item/' || erp_id,
       to_json({'product_id_sp': parent, 'variant_id_sp': own_id})::VARCHAR, under_new_product OR creates
FROM written
WHERE parent IS DISTINCT FROM old_parent AND erp_id IN (SELECT item_code FROM item_master)
