-- uses: priced_delivery_lines, repriced_notes
SELECT l.doc_name, l.line_no, l.item_code, l.qty, l.container, l.item_request, l.list_rate AS rate,
       l.list_retail_rate AS retail_rate, i.gst_percentage,
       l.rate IS DISTINCT FROM l.list_rate OR l.retail_rate IS DISTINCT FROM l.list_retail_rate AS price_changed
FROM priced_delivery_lines l
SEMI JOIN repriced_notes USING (doc_name)
LEFT JOIN item_master i USING (item_code)
