-- uses: live_items
SELECT hash_key AS order_id, range_key AS product_id, text['store'] AS store,
       number['requestedQuantity']::DECIMAL(18, 3) AS requested_quantity, text['stockOrderType'] AS stock_order_type
FROM live_items
WHERE table_name = 'order_items'
