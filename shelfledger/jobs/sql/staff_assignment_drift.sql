-- uses: live_items
WITH on_stores AS (
    SELECT hash_key AS store_id, unnest(doc ->> ['$.areaManager.M.id.S', '$.saeDetails.M.id.S']) AS partner_id
    FROM live_items WHERE table_name = 'stores'
), on_partners AS (
    SELECT unnest(doc ->> '$.stores.L[*].S') AS store_id, hash_key AS partner_id
    FROM live_items WHERE table_name = 'partners'
)
SELECT * FROM (SELECT *, 'store' AS known_to FROM (FROM on_stores EXCEPT FROM on_partners)
               UNION ALL
               SELECT *, 'partner' FROM (FROM on_partners EXCEPT FROM on_stores))
WHERE store_id IS NOT NULL AND partner_id IS NOT NULL
