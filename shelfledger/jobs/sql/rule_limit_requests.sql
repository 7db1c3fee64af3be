-- Members are sorted at the top level only, so this statement holds for rules whose deeper members come sorted.
-- uses: live_items, csv_records
WITH rules AS (
    SELECT hash_key AS location_level, range_key AS product_level,
           try_cast(regexp_extract(doc -> '$.maxLimit.M.value.N', '^" *(-?\d{1,12}) *"$', 1) AS BIGINT) AS old_limit,
           json_merge_patch(
               doc, '{"locationLevel":null,"productLevel":null,"maxLimit":{"M":{"value":null}}}',
               to_json({'locationLevel': {'S': hash_key}, 'productLevel': {'S': range_key},
                        'maxLimit': {'M': {'value': {'N': '40'}}}})) AS raised
    FROM live_items
    WHERE table_name = 'rules'
    QUALIFY seq = max(seq) OVER (PARTITION BY hash_key, range_key)
)
SELECT location_level, product_level, old_limit,
       '{' || array_to_string([to_json(name)::VARCHAR || ':' || (raised -> name)::VARCHAR
                               FOR name IN list_sort(json_keys(raised))], ',') || '}' AS body
FROM rules
WHERE location_level LIKE 'STORE%' AND old_limit < 40
  AND product_level IN (SELECT cell[1] FROM csv_records WHERE file_kind = 'limit_products')
