WITH batched AS (
    SELECT b.*, nullif(variant_id_sp, '') AS variant_id, (row_number() OVER (ORDER BY doc_name) - 1) // 25 AS batch_no,
           variant_id IS NOT NULL AND doc_name = max(doc_name) OVER (PARTITION BY variant_id_sp) AS is_put
    FROM bins b LEFT JOIN item_master USING (item_code)
    WHERE warehouse = 'PICK-A'
)
SELECT batch_no, count(*)::INT AS bin_count, (count(*) - count(variant_id))::INT AS unlinked,
       (count(variant_id) - count_if(is_put))::INT AS superseded, count_if(is_put)::INT AS puts,
       concat('[', string_agg(printf(
           '{"variantId":%s,"warehouse":"HUB-A","itemCode":%s,"erpId":%s,"availableQty":%s,"reservedQty":%s}',
           to_json(variant_id)::VARCHAR, to_json(item_code)::VARCHAR, to_json(doc_name)::VARCHAR,
           coalesce(rtrim(rtrim(sk_in_shelf::VARCHAR, '0'), '.'), 'null'),
           coalesce(rtrim(rtrim(sk_reserved::VARCHAR, '0'), '.'), 'null')), ',' ORDER BY doc_name) FILTER (is_put),
           ']') AS body
FROM batched
GROUP BY batch_no
