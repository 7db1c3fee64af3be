-- uses: csv_records, json_records
SELECT file_kind, file_path, row_number() OVER (PARTITION BY file_path ORDER BY seq) AS record_no,
       cell[1] AS record_key, cell[4] AS record_text
FROM csv_records WHERE file_kind = 'issues'
UNION ALL
SELECT file_kind, file_path, row_number() OVER (PARTITION BY file_path ORDER BY seq, place),
       product ->> 'erpId', product ->> 'name'
FROM (SELECT seq, unnest(products) AS product, generate_subscripts(products, 1) AS place
      FROM (SELECT seq, json_extract(doc, '$.data[*]') AS products FROM json_records WHERE file_kind = 'new_products'))
JOIN input_files USING (seq)
