-- uses: live_inventory
WITH published AS (
    SELECT variant_id_sp AS variant_id, 'HUB-A' AS warehouse, item_code, doc_name AS erp_id,
           sk_in_shelf AS available_qty, sk_reserved AS reserved_qty, true AS published
    FROM bins b JOIN item_master USING (item_code)
    WHERE b.warehouse = 'PICK-A' AND variant_id_sp <> ''
    QUALIFY doc_name = max(doc_name) OVER (PARTITION BY variant_id_sp)
)
SELECT * FROM published
UNION ALL
SELECT *, false FROM live_inventory ANTI JOIN published USING (variant_id, warehouse)
