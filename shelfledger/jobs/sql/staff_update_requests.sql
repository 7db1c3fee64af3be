-- uses: staff_rows
WITH requests AS (
    SELECT 1 AS stage, min(place) AS place, 'clear_stores' AS operation, id AS target_id,
           to_json({'storePartnerId': id, 'stores': []})::VARCHAR AS body
    FROM (SELECT 2 * seq AS place, am_id AS id FROM staff_rows UNION ALL SELECT 2 * seq + 1, sae_id FROM staff_rows)
    WHERE id IN (SELECT hash_key FROM kv_export WHERE env = 'live' AND table_name = 'partners')
    GROUP BY id
    UNION ALL
    SELECT 2, seq, 'assign_staff', store_id,
           to_json({'storeId': store_id, 'saeDetails': {'id': sae_id, 'name': sae, 'phoneNumber': sae_ph},
                    'areaManager': {'id': am_id, 'name': am, 'phoneNumber': am_ph}})::VARCHAR
    FROM staff_rows
    WHERE store_id IN (SELECT hash_key FROM kv_export WHERE env = 'live' AND table_name = 'stores')
    QUALIFY seq = min(seq) OVER (PARTITION BY store_id)
)
SELECT row_number() OVER (ORDER BY stage, place) AS request_no, operation, target_id, body FROM requests
