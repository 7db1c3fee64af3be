-- uses: product_catalog, live_products
WITH source AS (
    SELECT * FROM product_catalog QUALIFY seq = max(seq) OVER (PARTITION BY erp_id)
), compared AS (
    SELECT p.*, s.name AS new_name, s.brand AS new_brand,
           s.seq IS NOT NULL AND s.name IS DISTINCT FROM p.name AS name_differs,
           s.seq IS NOT NULL AND coalesce(s.brand, '') <> coalesce(p.brand, '') AS brand_differs
    FROM live_products p LEFT JOIN source s ON s.erp_id = if(p.is_last, p.erp_id, NULL)
)
SELECT id AS stored_id, id AS product_id, erp_id, if(name_differs, new_name, name) AS name,
       if(brand_differs, new_brand, brand) AS brand, categories,
       if(name_differs OR brand_differs, 'update', 'keep') AS action,
       if(brand_differs, ['brand'], []) || if(name_differs, ['name'], []) AS changed
FROM compared
UNION ALL
SELECT NULL, left(sha256(to_json(['product', erp_id])::VARCHAR), 32), erp_id, name, brand, categories, 'create', []
FROM source ANTI JOIN live_products USING (erp_id)
