-- uses: delivery_lines
WITH delivered AS (
    SELECT doc_name, item_code, sum(qty) AS qty FROM delivery_lines GROUP BY ALL
), billed AS (
    SELECT i.delivery_challan AS doc_name, l.item_code, sum(l.qty) AS qty
    FROM invoices i JOIN invoice_lines l ON l.parent = i.doc_name
    WHERE i.docstatus = 1 AND i.is_return = 0
    GROUP BY ALL
)
SELECT n.doc_name, coalesce(d.item_code, b.item_code) AS item_code, n.customer_name,
       coalesce(d.qty, 0)::DECIMAL(28, 3) AS delivered_qty, coalesce(b.qty, 0)::DECIMAL(28, 3) AS billed_qty,
       (billed_qty - delivered_qty)::DECIMAL(28, 3) AS difference
FROM delivered d
FULL JOIN billed b ON b.doc_name = d.doc_name AND b.item_code IS NOT DISTINCT FROM d.item_code
JOIN delivery_notes n ON n.doc_name = coalesce(d.doc_name, b.doc_name)
WHERE n.docstatus = 1 AND difference <> 0
