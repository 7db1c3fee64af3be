-- uses: live_variants
SELECT item_code,
       CASE WHEN v.id IS NULL THEN if(coalesce(m.variant_id_sp, '') = '', 'unlinked', 'unconfirmed')
            WHEN v.id = m.variant_id_sp AND v.product_id = m.product_id_sp THEN 'kept'
            ELSE if(coalesce(m.variant_id_sp, '') = '', 'linked', 'relinked') END AS action,
       coalesce(v.product_id, m.product_id_sp) AS product_id_sp, coalesce(v.id, m.variant_id_sp) AS variant_id_sp,
       m.product_id_sp AS old_product_id, m.variant_id_sp AS old_variant_id
FROM item_master m
LEFT JOIN (SELECT * FROM live_variants WHERE is_last AND erp_id <> '' AND product_id <> '') v ON v.erp_id = item_code
