-- uses: live_products, live_variants, correction_document_lines, create_store_users, reassign_partner_stores
WITH lists AS (
    SELECT 'sku_barcodes' AS list_name, id AS owner,
           (SELECT list(to_json({'barcode': barcode})::VARCHAR ORDER BY seq)
            FROM (SELECT barcode, min(seq) AS seq FROM live_variants WHERE product_id = p.id GROUP BY ALL)) AS texts
    FROM (SELECT DISTINCT id FROM live_products) p
    UNION ALL
    SELECT 'correction_items', left(sha256(to_json(['correction', doc_type, original])::VARCHAR), 32),
           list(printf('{"item_code":%s,"qty":%s,"rate":%s,"retail_rate":%s}', to_json(item_code)::VARCHAR,
                       numbers[1], numbers[2], numbers[3]) ORDER BY idx, line_id)
    FROM (SELECT *, [coalesce(rtrim(rtrim(value::VARCHAR, '0'), '.'), 'null')
                     FOR value IN [qty, rate, retail_rate]] AS numbers
          FROM correction_document_lines JOIN (SELECT line_id, idx FROM invoice_lines) USING (line_id))
    GROUP BY doc_type, original
    UNION ALL
    SELECT 'user_stores', phone_number, [to_json({'store': shop})::VARCHAR FOR shop IN stores] FROM create_store_users
    UNION ALL
    SELECT 'partner_stores', partner_id, [to_json({'store_id': shop})::VARCHAR FOR shop IN stores]
    FROM reassign_partner_stores WHERE listed
), placed AS (
    SELECT *, (sum(strlen(text)) OVER (PARTITION BY list_name, owner ORDER BY place) - strlen(text)) // 4096 AS slot
    FROM (SELECT list_name, owner, unnest(texts) || chr(10) AS text, generate_subscripts(texts, 1) AS place FROM lists)
), pages AS (
    SELECT list_name, owner, slot, count(text)::INT AS line_count,
           coalesce(string_agg(text, '' ORDER BY place), '') AS body
    FROM lists LEFT JOIN placed USING (list_name, owner)
    GROUP BY ALL
)
SELECT list_name, owner, row_number() OVER (PARTITION BY list_name, owner ORDER BY slot) AS page_no,
       count(*) OVER (PARTITION BY list_name, owner) AS page_count, line_count, strlen(body) AS body_bytes, body
FROM pages
