-- uses: live_products
SELECT id AS product_id, erp_id, name, brand, categories, true AS show_in_app, true AS show_in_app_list,
       NOT coalesce(p.show_in_app AND p.show_in_app_list, false) AS was_changed
FROM live_products p
