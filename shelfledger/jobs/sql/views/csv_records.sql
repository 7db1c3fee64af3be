-- CSV records: each cell as text, as text if it is a number, and as text if it is a whole number.
-- uses: csv_lines
SELECT r.seq, r.file_kind, r.file_path, h.cells AS header,
       [nullif(c, '') FOR c IN r.cells] AS cell,
       [CASE WHEN regexp_full_match(c, ' *-?\d{1,12}(\.\d+)? *') THEN trim(c) END FOR c IN r.cells] AS number,
       [CASE WHEN regexp_full_match(c, ' *-?\d{1,12} *') THEN trim(c) END FOR c IN r.cells] AS whole
FROM csv_lines r
LEFT JOIN csv_lines h ON h.file_path = r.file_path AND h.file_kind = r.file_kind AND h.line_no = 1
WHERE r.line_no <> 1 AND r.line_text <> ''
