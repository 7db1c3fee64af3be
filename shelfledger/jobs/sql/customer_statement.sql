SELECT doc_name, customer_name, row_number() OVER entries AS entry_no, creation,
       coalesce(grand_total, 0) AS amount, (sum(coalesce(grand_total, 0)) OVER entries)::DECIMAL(28, 6) AS balance
FROM invoices
WHERE docstatus = 1 AND customer_name IS NOT NULL
WINDOW entries AS (PARTITION BY customer_name ORDER BY creation, doc_name)
