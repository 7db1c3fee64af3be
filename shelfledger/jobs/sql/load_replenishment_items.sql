-- uses: live_order_items, order_lines
SELECT order_id, product_id, l.store, l.quantity AS requested_quantity, 'ARS' AS stock_order_type,
       if(i.order_id IS NULL, 'added', 'replaced') AS action
FROM order_lines l LEFT JOIN live_order_items i USING (order_id, product_id)
QUALIFY seq = max(seq) OVER (PARTITION BY order_id, product_id)
UNION ALL
SELECT *, 'kept' FROM live_order_items ANTI JOIN order_lines USING (order_id, product_id)
