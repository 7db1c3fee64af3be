WITH latest AS (
    SELECT * FROM kv_export
    WHERE table_name <> 'store_prices' AND table_name IN (SELECT table_name FROM kv_export WHERE env = 'staging')
    QUALIFY seq = max(seq) OVER (PARTITION BY env, table_name, hash_key, range_key)
), puts AS (
    SELECT l.*, if(s.seq IS NULL, 'added', 'replaced') AS action,
           row_number() OVER (PARTITION BY table_name ORDER BY l.seq) - 1 AS place
    FROM (FROM latest WHERE env = 'live') l
    LEFT JOIN (FROM latest WHERE env = 'staging') s USING (table_name, hash_key, range_key)
    WHERE s.seq IS NULL OR l.attrs IS DISTINCT FROM s.attrs
)
SELECT table_name, hash_key, range_key, action, attrs, place // 25 AS batch_no, (place % 25)::INT AS slot FROM puts
