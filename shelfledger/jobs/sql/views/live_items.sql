-- Live items with their attributes by name: those that are text, numbers and whole numbers.
-- uses: kv_documents
SELECT *,
       map(names, [CASE WHEN json_type(v, '$.S') = 'VARCHAR' THEN v ->> 'S' END FOR v IN tagged]) AS text,
       map(names, [CASE WHEN regexp_full_match(v -> 'N', '" *-?\d{1,12}(\.\d+)? *"') THEN trim(v ->> 'N') END
                   FOR v IN tagged]) AS number,
       map(names, [CASE WHEN regexp_full_match(v -> 'N', '" *-?\d{1,12} *"') THEN trim(v ->> 'N') END
                   FOR v IN tagged]) AS whole
FROM (SELECT *, json_keys(doc) AS names, json_extract(doc, '$.*') AS tagged FROM kv_documents WHERE env = 'live')
