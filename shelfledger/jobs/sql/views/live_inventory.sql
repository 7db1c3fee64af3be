-- uses: live_items
SELECT hash_key AS variant_id, range_key AS warehouse, text['itemCode'] AS item_code, text['erpId'] AS erp_id,
       number['availableQty']::DECIMAL(18, 3) AS available_qty, number['reservedQty']::DECIMAL(18, 3) AS reserved_qty
FROM live_items
WHERE table_name = 'inventory'
