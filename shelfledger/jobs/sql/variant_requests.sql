-- uses: mirror_variants
SELECT erp_id, if(action = 'create', 'POST', 'PUT') AS method,
       if(action = 'create', '/product/' || product_id || '/variant',
          '/product/' || coalesce(old_product_id, product_id) || '/variant/' || variant_id) AS path,
       '{' || array_to_string(
           ['"' || m[1] || '":' || coalesce(m[2], 'null')
            FOR m IN [['barcode', to_json(barcode)::VARCHAR], ['bundleQty', bundle_qty::VARCHAR],
                      ['erpId', to_json(erp_id)::VARCHAR], ['maxQty', max_qty::VARCHAR],
                      ['mrp', rtrim(rtrim(mrp::VARCHAR, '0'), '.')],
                      ['pickingCategory', to_json(picking_category)::VARCHAR],
                      ['productId', to_json(product_id)::VARCHAR],
                      ['sellingPrice', rtrim(rtrim(selling_price::VARCHAR, '0'), '.')]]
            IF action = 'create' OR list_contains(changed, m[1])], ',') || '}' AS body
FROM mirror_variants
WHERE action <> 'reject'
