WITH latest AS (
    SELECT * FROM kv_export
    WHERE table_name <> 'store_prices' AND table_name IN (SELECT table_name FROM kv_export WHERE env = 'staging')
    QUALIFY seq = max(seq) OVER (PARTITION BY env, table_name, hash_key, range_key)
)
SELECT table_name, hash_key, range_key, if(s.seq IS NULL, 'insert', 'update') AS action,
       s.attrs AS old_attrs, l.attrs AS new_attrs
FROM (FROM latest WHERE env = 'live') l
LEFT JOIN (FROM latest WHERE env = 'staging') s USING (table_name, hash_key, range_key)
WHERE s.seq IS NULL OR l.attrs IS DISTINCT FROM s.attrs
