SELECT doc_name, customer_name, creation, is_return,
       coalesce(list(struct_pack(line_id, idx, item_code, qty, rate, retail_rate) ORDER BY idx, line_id)
                FILTER (line_id IS NOT NULL), []) AS doc_lines
FROM invoices LEFT JOIN invoice_lines ON parent = doc_name
GROUP BY ALL
