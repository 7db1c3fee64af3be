-- uses: mirror_products, mirror_variants
WITH measures AS (
    SELECT 'product' AS entity, unnest(['create', 'update', 'brand', 'name']) AS measure
    UNION ALL
    SELECT 'variant', unnest(['create', 'update', 'reject', 'barcode', 'bundleQty', 'maxQty', 'mrp',
                              'pickingCategory', 'productId', 'sellingPrice'])
), occurrences AS (
    SELECT 'product' AS entity, unnest([action] || changed) AS measure, 1 AS seen FROM mirror_products
    UNION ALL
    SELECT 'variant', unnest([action] || changed), 1 FROM mirror_variants
)
SELECT entity, measure, count(seen) AS n
FROM measures LEFT JOIN occurrences USING (entity, measure)
GROUP BY ALL
