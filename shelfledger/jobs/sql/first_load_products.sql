-- uses: json_records
WITH elements AS (
    SELECT seq, unnest(products, recursive := true), generate_subscripts(products, 1) AS place
    FROM (SELECT seq, from_json(doc -> 'data', '[{"erpId": "VARCHAR", "name": "VARCHAR", "brand": "VARCHAR",
                                                   "categories": ["VARCHAR"]}]') AS products
          FROM json_records WHERE file_kind = 'new_products')
), kept AS (
    SELECT * FROM elements WHERE erpId <> ''
    QUALIFY row_number() OVER (PARTITION BY erpId ORDER BY seq DESC, place DESC) = 1
)
SELECT erpId AS erp_id, left(sha256(to_json(['product', erpId])::VARCHAR), 32) AS product_id, name, brand, categories,
       (row_number() OVER (ORDER BY seq, place) - 1) // 600 AS batch_no
FROM kept
