SELECT item_code, l.gst_percentage AS billed_percentage, count(*) AS line_count,
       sum(amount)::DECIMAL(28, 6) AS gross_value, sum(amount - net_amount)::DECIMAL(28, 6) AS tax_billed,
       m.gst_percentage AS item_percentage,
       gross_value * m.gst_percentage / nullif(100 + m.gst_percentage, 0) AS tax_due
FROM invoice_lines l JOIN invoices ON doc_name = parent JOIN item_master m USING (item_code)
WHERE docstatus = 1 AND amount - net_amount IS NOT NULL
  AND m.gst_percentage IS NOT NULL AND l.gst_percentage IS DISTINCT FROM m.gst_percentage
GROUP BY item_code, l.gst_percentage, m.gst_percentage
