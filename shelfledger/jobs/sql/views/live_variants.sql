-- uses: live_items
SELECT seq, hash_key AS id, text['productId'] AS product_id, text['erpId'] AS erp_id, text['barcode'] AS barcode,
       text['pickingCategory'] AS picking_category,
       number['mrp']::DECIMAL(18, 6) AS mrp, number['sellingPrice']::DECIMAL(18, 6) AS selling_price,
       whole['bundleQty']::BIGINT AS bundle_qty, whole['maxQty']::BIGINT AS max_qty,
       seq = max(seq) OVER (PARTITION BY text['erpId']) AS is_last
FROM live_items
WHERE table_name = 'variants'
