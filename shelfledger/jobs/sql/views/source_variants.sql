-- One catalog row per item code.
-- uses: variant_catalog
SELECT * FROM variant_catalog
QUALIFY row_number() OVER (PARTITION BY erp_id ORDER BY alias DESC, picking_category DESC NULLS LAST) = 1
