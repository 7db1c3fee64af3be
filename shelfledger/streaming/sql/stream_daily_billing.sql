SELECT (creation + INTERVAL 330 MINUTE)::DATE AS billing_day, source_warehouse,
       count(*) FILTER (is_return <> 1) AS sales_invoices,
       coalesce(sum(grand_total) FILTER (is_return <> 1), 0)::DECIMAL(28, 6) AS billed,
       count(*) FILTER (is_return = 1) AS credit_notes,
       coalesce(sum(grand_total) FILTER (is_return = 1), 0)::DECIMAL(28, 6) AS credited
FROM invoices
WHERE docstatus = 1
GROUP BY ALL
