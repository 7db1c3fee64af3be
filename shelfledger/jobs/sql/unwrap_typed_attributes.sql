-- uses: kv_documents
WITH RECURSIVE nodes AS (
    SELECT seq, table_name, unnest(json_keys(doc)) AS attr_path, unnest(json_extract(doc, '$.*')) AS tagged
    FROM kv_documents
    UNION ALL
    SELECT seq, table_name,
           attr_path || unnest(['.' || name FOR name IN coalesce(json_keys(tagged, '$.M'), [])]
                               || ['[' || i || ']' FOR i IN range(len(json_extract(tagged, '$.L[*]')))]),
           unnest(json_extract(tagged, '$.M.*') || json_extract(tagged, '$.L[*]'))
    FROM nodes
)
SELECT seq, table_name, attr_path, type_tag, CASE WHEN type_tag <> 'NULL' THEN tagged ->> type_tag END AS attr_value
FROM (SELECT *, unnest(json_keys(tagged)) AS type_tag FROM nodes)
WHERE type_tag IN ('S', 'N', 'BOOL', 'NULL')
