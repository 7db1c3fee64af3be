WITH staging AS (
    SELECT * FROM kv_export WHERE env = 'staging'
), copied AS (
    SELECT * FROM kv_export
    WHERE env = 'live' AND table_name <> 'store_prices' AND table_name IN (SELECT table_name FROM staging)
)
SELECT table_name, hash_key, range_key, c.attrs, if(s.seq IS NULL, 'added', 'replaced') AS action
FROM copied c LEFT JOIN staging s USING (table_name, hash_key, range_key)
UNION ALL
SELECT table_name, hash_key, range_key, attrs, 'kept'
FROM staging ANTI JOIN copied USING (table_name, hash_key, range_key)
