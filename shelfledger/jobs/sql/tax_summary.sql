SELECT CASE grouping(tax_month) + grouping(source_warehouse) + grouping(gst_percentage)
            WHEN 0 THEN 'rate' WHEN 1 THEN 'warehouse' WHEN 2 THEN 'month' ELSE 'all' END AS summary_level,
       tax_month, source_warehouse, gst_percentage, count(*) AS line_count,
       sum(net_amount)::DECIMAL(28, 6) AS net_value, sum(amount - net_amount)::DECIMAL(28, 6) AS tax_value
FROM invoice_lines
JOIN (SELECT *, strftime(creation + INTERVAL 330 MINUTE, '%Y-%m') AS tax_month FROM invoices) ON doc_name = parent
WHERE docstatus = 1 AND amount IS NOT NULL AND net_amount IS NOT NULL
GROUP BY ROLLUP (tax_month, source_warehouse, gst_percentage)
HAVING count(*) > 0
