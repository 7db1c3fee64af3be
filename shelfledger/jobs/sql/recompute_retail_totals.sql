WITH sums AS (
    SELECT doc_name, net_total,
           net_total IS NOT NULL AND count(line_id)
           = count(qty::DOUBLE + retail_rate + amount + net_amount + nullif(gst_percentage, -100)) AS ok,
           coalesce(sum(qty::DOUBLE * retail_rate * 100 / (100 + gst_percentage)), 0) AS net,
           coalesce(sum(amount - net_amount), 0) AS tax,
           round(coalesce(sum(qty::DECIMAL(28, 3) * retail_rate), 0), 6) AS gross
    FROM invoices LEFT JOIN invoice_lines ON parent = doc_name
    WHERE is_return = 0 AND docstatus = 1
    GROUP BY doc_name, net_total
)
SELECT doc_name, if(ok, 'ok', 'failed') AS status, if(ok, net, NULL) AS retail_net_total,
       if(ok, tax, NULL)::DECIMAL(28, 6) AS retail_total_taxes_and_charges,
       if(ok, gross, NULL)::DECIMAL(28, 6) AS retail_grand_total,
       if(ok, net_total - net, NULL) AS retail_discount_amount
FROM sums
