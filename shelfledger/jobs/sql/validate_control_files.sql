-- uses: csv_lines
WITH lines AS (
    SELECT *, line_no <> 1 AND line_text <> '' AS is_record,
           max(if(line_no = 1 AND line_text <> '', len(cells), NULL)) OVER (PARTITION BY file_kind, file_path) AS width
    FROM csv_lines
    WHERE file_path LIKE '%.csv'
)
SELECT file_kind, file_path, width::INT AS header_cells, count(*) FILTER (is_record) AS records,
       count(*) FILTER (line_no <> 1 AND line_text = '') AS empty_lines,
       count(*) FILTER (is_record AND len(cells) < width) AS short_records,
       count(*) FILTER (is_record AND len(cells) > width) AS long_records,
       records - count(DISTINCT line_text) FILTER (is_record) AS repeated_records
FROM lines
GROUP BY file_kind, file_path, width
