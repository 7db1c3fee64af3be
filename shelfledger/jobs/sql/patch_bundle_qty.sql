-- uses: csv_records, live_variants
WITH updates AS (
    SELECT cell[list_position(header, 'id')] AS id, cell[list_position(header, 'product_id')] AS product_id,
           arg_max(whole[list_position(header, 'bundle_qty')], seq)::BIGINT AS size
    FROM csv_records
    WHERE file_kind = 'bundle_updates' AND whole[list_position(header, 'bundle_qty')] IS NOT NULL
    GROUP BY ALL
)
SELECT id AS variant_id, product_id, v.bundle_qty AS old_bundle_qty, coalesce(size, v.bundle_qty) AS bundle_qty,
       size IS NOT NULL AS patched
FROM live_variants v LEFT JOIN updates USING (id, product_id)
