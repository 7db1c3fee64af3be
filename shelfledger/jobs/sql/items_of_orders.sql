-- uses: live_order_items, csv_records
SELECT * FROM live_order_items WHERE order_id IN (SELECT cell[2] FROM csv_records WHERE file_kind = 'listed_orders')
