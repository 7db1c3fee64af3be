SELECT print_note_reference[27:-2] AS original,
       count(*) FILTER (print_note_reference[20:21] = 'CN') AS credit_notes,
       count(*) - credit_notes AS sales_invoices, coalesce(sum(grand_total), 0)::DECIMAL(28, 6) AS net_billed,
       if(credit_notes = sales_invoices, 'repeated', 'half_posted') AS problem
FROM invoices
WHERE docstatus = 1 AND regexp_full_match(print_note_reference, 'Wrong Price Adjust (CN|SI) of \[.+\]')
GROUP BY original
HAVING credit_notes <> 1 OR sales_invoices <> 1
