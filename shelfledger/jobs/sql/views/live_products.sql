-- uses: live_items
SELECT seq, hash_key AS id, text['erpId'] AS erp_id, text['name'] AS name, text['brand'] AS brand,
       CASE WHEN json_type(doc, '$.categories.L') = 'ARRAY'
            THEN [c ->> 'S' FOR c IN json_extract(doc, '$.categories.L[*]')] END AS categories,
       (doc -> '$.showInApp.BOOL')::VARCHAR = 'true' AS show_in_app,
       (doc -> '$.showInAppList.BOOL')::VARCHAR = 'true' AS show_in_app_list,
       seq = max(seq) OVER (PARTITION BY text['erpId']) AS is_last
FROM live_items
WHERE table_name = 'products'
