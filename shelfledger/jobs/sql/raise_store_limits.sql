-- uses: live_items, csv_records
WITH rules AS (
    SELECT hash_key AS location_level, range_key AS product_level,
           try_cast(regexp_extract(doc -> '$.maxLimit.M.value.N', '^" *(-?\d{1,12}) *"$', 1) AS BIGINT) AS old_limit,
           coalesce(hash_key LIKE 'STORE%' AND old_limit < 40
                    AND range_key IN (SELECT cell[1] FROM csv_records WHERE file_kind = 'limit_products'),
                    false) AS raised
    FROM live_items
    WHERE table_name = 'rules'
)
SELECT location_level, product_level, old_limit, if(raised, 40, old_limit) AS max_limit, raised FROM rules
