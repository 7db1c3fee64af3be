SELECT doc_name, customer_name, grand_total, count(line_id) AS line_count, count(DISTINCT item_code) AS item_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 6) AS line_total
FROM invoices LEFT JOIN invoice_lines ON parent = doc_name
GROUP BY ALL
