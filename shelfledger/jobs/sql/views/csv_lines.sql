-- Every line of a CSV file with its cells.
SELECT *,
       [CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END
        FOR c IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM input_files
WHERE file_kind NOT IN ('new_products', 'movements', 'responses', 'run_log') OR file_path LIKE '%.csv'
