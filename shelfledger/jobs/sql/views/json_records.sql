-- Lines that are a valid JSON object.
SELECT * FROM (
    SELECT seq, file_kind, line_text,
           CASE WHEN json_valid(line_text) AND ltrim(line_text) LIKE '{%' THEN line_text::JSON END AS doc
    FROM input_files
    WHERE file_kind IN ('new_products', 'movements', 'responses'))
WHERE doc IS NOT NULL
