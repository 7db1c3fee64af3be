-- uses: kv_documents
WITH contents AS (
    SELECT seq, list((node.fullkey, node.type, node.atom::VARCHAR) ORDER BY node.fullkey) AS content
    FROM kv_documents, json_tree(doc) node
    GROUP BY seq
), items AS (
    SELECT * FROM kv_export LEFT JOIN contents USING (seq)
), states AS (
    SELECT table_name,
           CASE WHEN s.seq IS NULL THEN 'only_live' WHEN l.seq IS NULL THEN 'only_staging'
                WHEN l.content IS NULL OR s.content IS NULL THEN 'unreadable'
                WHEN l.content IS NOT DISTINCT FROM s.content THEN 'same' ELSE 'different' END AS state
    FROM (SELECT * FROM items WHERE env = 'live') l
    FULL JOIN (SELECT * FROM items WHERE env = 'staging') s USING (table_name, hash_key, range_key)
)
SELECT table_name, count(*) FILTER (state = 'only_live') AS only_live,
       count(*) FILTER (state = 'only_staging') AS only_staging, count(*) FILTER (state = 'unreadable') AS unreadable,
       count(*) FILTER (state = 'same') AS same, count(*) FILTER (state = 'different') AS different
FROM states
GROUP BY ALL
