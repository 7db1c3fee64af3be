SELECT (n - 1) // 100 AS batch_no, min(doc_name) AS first_name, max(doc_name) AS last_name,
       count(*)::INT AS documents, max(n) AS next_skip
FROM (SELECT doc_name, row_number() OVER (ORDER BY doc_name) AS n FROM invoices WHERE is_return = 0 AND docstatus = 1)
GROUP BY ALL
