-- uses: priced_delivery_lines
WITH lines AS (
    SELECT doc_name, qty IS NULL OR list_rate IS NULL OR list_retail_rate IS NULL AS unpriced,
           rate IS DISTINCT FROM list_rate OR retail_rate IS DISTINCT FROM list_retail_rate AS off_list
    FROM priced_delivery_lines
), notes AS (
    SELECT *,
           (SELECT count(*) FROM lines l WHERE l.doc_name = n.doc_name AND off_list AND NOT unpriced) AS wrong_lines,
           (SELECT count(*) FROM lines l WHERE l.doc_name = n.doc_name AND unpriced) AS unpriced_lines,
           (SELECT count(*) FROM invoices WHERE delivery_challan = n.doc_name AND is_return = 0) AS invoice_count
    FROM delivery_notes n
    WHERE (creation + INTERVAL 330 MINUTE)::DATE IN ('2023-03-20', '2023-03-21')
)
SELECT doc_name, customer_name, creation, wrong_lines, unpriced_lines, invoice_count,
       CASE WHEN creation + INTERVAL 330 MINUTE < '2023-03-21 15:03:12.433' AND list_contains(recon_completed, 0)
                 AND unpriced_lines = 0
            THEN if(invoice_count > 0, 'both', 'repricing')
            ELSE if(invoice_count > 0, 'invoice_correction', 'none') END AS covered_by
FROM notes
