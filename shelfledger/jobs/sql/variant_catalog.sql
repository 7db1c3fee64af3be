WITH stock AS (
    SELECT product_code, mrp, max(selling_price) AS selling_price
    FROM catalog_sources
    WHERE source_table = 'stock_warehouse' AND category IS NOT NULL AND mrp IS NOT NULL
    GROUP BY ALL
), demand AS (
    SELECT alias, ceil(max(greatest(mx, visibility))) AS q
    FROM catalog_sources
    WHERE source_table = 'alias_replenishment' AND isfinite(mx) AND isfinite(visibility)
    GROUP BY ALL
), paired AS (
    SELECT d.product_code AS barcode, d.product_identifier AS alias, d.picking_category, s.mrp, s.selling_price,
           max(d.spa_bundle) OVER (PARTITION BY d.product_identifier) AS b
    FROM catalog_sources d JOIN stock s USING (product_code)
    WHERE d.source_table = 'product_details' AND d.product_identifier IS NOT NULL
)
SELECT DISTINCT barcode || '-' || rtrim(rtrim(mrp::VARCHAR, '0'), '.') AS erp_id, alias, picking_category, barcode,
       mrp, selling_price, b AS bundle_qty,
       greatest(if(mrp > 350, 1, 3) * b, floor(coalesce(q, 0) / b * b)::BIGINT) AS max_qty
FROM paired LEFT JOIN demand USING (alias)
WHERE b IS DISTINCT FROM 0
