-- uses: mirror_products
SELECT erp_id, if(action = 'create', 'POST', 'PUT') AS method,
       '/product' || coalesce('/' || stored_id, '') AS path,
       '{' || array_to_string(
           ['"' || m[1] || '":' || coalesce(m[2], 'null')
            FOR m IN [['brand', to_json(brand)::VARCHAR], ['categories', to_json(categories)::VARCHAR],
                      ['erpId', to_json(erp_id)::VARCHAR], ['name', to_json(name)::VARCHAR]]
            IF action = 'create' OR list_contains(changed, m[1])], ',') || '}' AS body
FROM mirror_products
WHERE action <> 'keep'
