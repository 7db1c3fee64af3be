-- uses: load_replenishment_items
SELECT *, (requested_qty - shelf_qty)::DECIMAL(28, 3) AS shortfall
FROM (SELECT product_id, count(*) AS order_count, sum(requested_quantity)::DECIMAL(28, 3) AS requested_qty,
             (SELECT coalesce(sum(sk_in_shelf), 0)::DECIMAL(28, 3) FROM bins JOIN item_master USING (item_code)
              WHERE warehouse = 'PICK-A' AND sk_in_shelf > 0 AND product_id_sp = product_id) AS shelf_qty
      FROM load_replenishment_items
      WHERE stock_order_type = 'ARS' AND requested_quantity > 0
      GROUP BY product_id)
WHERE requested_qty > shelf_qty
