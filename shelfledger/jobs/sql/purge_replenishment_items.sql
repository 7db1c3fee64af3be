-- uses: live_order_items, csv_records
SELECT * FROM live_order_items i
WHERE NOT EXISTS (SELECT 1 FROM csv_records
                  WHERE file_kind = 'listed_orders' AND cell[1] = i.store AND cell[2] = i.order_id
                    AND i.stock_order_type = 'ARS')
