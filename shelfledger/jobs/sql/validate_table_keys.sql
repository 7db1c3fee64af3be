SELECT table_name, row_key::VARCHAR AS row_key, count(*) AS row_count
FROM (SELECT 'bins' AS table_name, to_json(struct_pack(warehouse, item_code)) AS row_key FROM bins
      UNION ALL SELECT 'input_files', to_json(struct_pack(file_kind, file_path, line_no)) FROM input_files
      UNION ALL SELECT 'invoice_lines', to_json(struct_pack(parent, idx)) FROM invoice_lines
      UNION ALL SELECT 'kv_export', to_json(struct_pack(env, table_name, hash_key, range_key)) FROM kv_export
      UNION ALL SELECT 'picks', to_json(struct_pack(seq)) FROM picks) keys
GROUP BY table_name, keys.row_key
HAVING row_count > 1 OR list_contains(json_type(keys.row_key, '$.*'), 'NULL')
