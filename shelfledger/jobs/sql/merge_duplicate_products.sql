-- uses: live_items
WITH items AS (
    SELECT * FROM live_items
    QUALIFY seq = max(seq) OVER (PARTITION BY table_name, hash_key, if(table_name = 'products', '', range_key))
), retired AS (
    SELECT range_key AS own_range, hash_key AS old_id, arg_max(hash_key, seq) OVER (PARTITION BY text['erpId']) AS new_id
    FROM items
    WHERE table_name = 'products' AND text['erpId'] <> ''
    QUALIFY old_id <> new_id
), movers AS (
    SELECT table_name, hash_key, range_key, seq, old_id, new_id, prefix || new_id AS new_key
    FROM items
    JOIN (VALUES ('order_items', ''), ('rules', 'PRODUCT#')) prefixes(table_name, prefix) USING (table_name)
    JOIN retired ON substr(range_key, length(prefix) + 1) = old_id
    WHERE starts_with(range_key, prefix)
)
SELECT 'products' AS table_name, old_id AS hash_key, own_range AS range_key, 'delete' AS action, old_id, new_id
FROM retired
UNION ALL
SELECT table_name, hash_key, range_key, 'repoint', old_id, new_id
FROM items JOIN retired ON text['productId'] = old_id WHERE table_name = 'variants'
UNION ALL
SELECT 'item_master', item_code, '', 'repoint', old_id, new_id FROM item_master JOIN retired ON product_id_sp = old_id
UNION ALL
SELECT m.table_name, m.hash_key, m.range_key,
       if(held.seq IS NULL AND m.seq = max(m.seq) OVER (PARTITION BY m.table_name, m.hash_key, new_key),
          'rekey', 'conflict'),
       old_id, new_id
FROM movers m
LEFT JOIN items held ON held.table_name = m.table_name AND held.hash_key = m.hash_key AND held.range_key = new_key
