-- Lines that have a header, with their list prices. `units` is the quantity, wide enough to multiply.
-- uses: current_prices
SELECT l.*, l.qty::DECIMAL(28, 3) AS units, i.customer_name, i.is_return, i.docstatus, i.creation,
       coalesce(own.purchase, general.purchase) AS list_rate,
       coalesce(own.retail, general.retail) AS list_retail_rate,
       l.qty IS NULL OR l.rate IS NULL OR list_rate IS NULL OR list_retail_rate IS NULL AS is_unpriced,
       NOT is_unpriced AND (l.rate <> list_rate OR l.retail_rate IS DISTINCT FROM list_retail_rate) AS is_wrong
FROM invoice_lines l
JOIN invoices i ON i.doc_name = l.parent
LEFT JOIN current_prices own ON own.item_code = l.item_code AND own.customer_name = i.customer_name
LEFT JOIN current_prices general ON general.item_code = l.item_code AND general.customer_name IS NULL
