-- uses: live_products, live_variants
WITH skus AS (
    SELECT 'product' AS feed, 1000 AS size, 100 AS per_run, id, row_number() OVER (ORDER BY seq) AS n
    FROM live_products
    UNION ALL
    SELECT 'variant', 1, 1000, id, row_number() OVER (ORDER BY seq)
    FROM live_variants WHERE product_id IN (SELECT id FROM live_products)
)
SELECT feed, (n - 1) // size AS batch_no, (n - 1) // size // per_run AS run_no, list(id ORDER BY n) AS sku_codes,
       max(n) AS next_skip
FROM skus
GROUP BY ALL
