-- uses: mirror_variants
SELECT i.item_code, if(m.erp_id IS NULL, i.product_id_sp, m.product_id) AS product_id_sp,
       CASE m.action WHEN 'create' THEN left(sha256(to_json(['variant', m.erp_id])::VARCHAR), 32)
                     WHEN 'update' THEN m.variant_id ELSE i.variant_id_sp END AS variant_id_sp,
       m.erp_id IS NOT NULL AS relinked
FROM item_master i
LEFT JOIN (SELECT * FROM mirror_variants WHERE action = 'create' OR list_contains(changed, 'productId')) m
       ON m.erp_id = i.item_code
