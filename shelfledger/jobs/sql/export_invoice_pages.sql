WITH texts AS (
    SELECT parent AS doc_name, idx, line_id,
           printf('{"line_id":%d,"idx":%d,"item_code":%s,"qty":%s,"rate":%s,"retail_rate":%s}', line_id, idx,
                  coalesce(to_json(item_code)::VARCHAR, 'null'), numbers[1], numbers[2], numbers[3]) || chr(10) AS text
    FROM (SELECT *, [coalesce(rtrim(rtrim(value::VARCHAR, '0'), '.'), 'null')
                     FOR value IN [qty, rate, retail_rate]] AS numbers
          FROM invoice_lines)
), placed AS (
    SELECT *, (sum(strlen(text)) OVER (PARTITION BY doc_name ORDER BY idx, line_id) - strlen(text)) // 4096 AS slot
    FROM texts
), pages AS (
    SELECT doc_name, slot, count(text)::INT AS line_count,
           coalesce(string_agg(text, '' ORDER BY idx, line_id), '') AS body
    FROM invoices LEFT JOIN placed USING (doc_name)
    GROUP BY ALL
)
SELECT doc_name, row_number() OVER (PARTITION BY doc_name ORDER BY slot) AS page_no,
       count(*) OVER (PARTITION BY doc_name) AS page_count, line_count, strlen(body) AS body_bytes, body
FROM pages
