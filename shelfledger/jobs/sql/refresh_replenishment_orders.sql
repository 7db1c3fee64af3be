-- uses: live_items, order_lines, csv_records
WITH stored AS (
    SELECT hash_key AS order_id, range_key AS product_id, text['store'] AS store,
           number['requestedQuantity']::DECIMAL(18, 3) AS quantity, text['stockOrderType'] AS kind
    FROM live_items
    WHERE table_name = 'order_items'
    QUALIFY seq = max(seq) OVER (PARTITION BY hash_key, range_key)
), loaded AS (
    SELECT order_id, product_id, store, quantity, 'ARS' AS kind FROM order_lines
    QUALIFY seq = max(seq) OVER (PARTITION BY order_id, product_id)
), refreshed AS (
    SELECT * FROM loaded
    UNION ALL
    SELECT s.* FROM stored s ANTI JOIN loaded USING (order_id, product_id)
    WHERE NOT EXISTS (SELECT 1 FROM csv_records
                      WHERE file_kind = 'listed_orders' AND cell[1] = s.store AND cell[2] = s.order_id
                        AND s.kind = 'ARS')
)
SELECT order_id, product_id,
       CASE WHEN o.order_id IS NULL THEN 'insert' WHEN n.order_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       o.store AS old_store, o.quantity AS old_quantity, o.kind AS old_type,
       n.store AS new_store, n.quantity AS new_quantity, n.kind AS new_type
FROM stored o FULL JOIN refreshed n USING (order_id, product_id)
WHERE action <> 'update' OR o.store IS DISTINCT FROM n.store OR o.quantity IS DISTINCT FROM n.quantity
   OR o.kind IS DISTINCT FROM n.kind
