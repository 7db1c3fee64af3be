-- uses: repriced_notes, reprice_delivery_notes
WITH lines AS (
    SELECT *, [coalesce(to_json(value)::VARCHAR, 'null') FOR value IN [item_code, container, item_request]] AS texts,
           [coalesce(rtrim(rtrim(value::VARCHAR, '0'), '.'), 'null')
            FOR value IN [qty, rate, retail_rate, gst_percentage]] AS numbers
    FROM reprice_delivery_notes
), contents AS (
    SELECT doc_name,
           string_agg(printf('{"item_code":%s,"qty":%s,"container":%s,"item_request":%s,'
                             || '"rate":%s,"retail_rate":%s,"gst_percentage":%s}',
                             texts[1], numbers[1], texts[2], texts[3], numbers[2], numbers[3], numbers[4]),
                      ',' ORDER BY line_no) AS items,
           [rtrim(rtrim(value::VARCHAR, '0'), '.')
            FOR value IN [round(sum(qty::DECIMAL(20, 3) * rate), 2)::DECIMAL(30, 6),
                          round(sum(qty::DECIMAL(20, 3) * retail_rate), 6)::DECIMAL(30, 6)]] AS totals
    FROM lines GROUP BY doc_name
), notes AS (
    SELECT doc_name, row_number() OVER (ORDER BY creation DESC, doc_name) AS note_no,
           printf('{"customer":%s,"items":[%s],"grand_total":%s,"retail_grand_total":%s}',
                  coalesce(to_json(customer_name)::VARCHAR, 'null'), coalesce(items, ''),
                  coalesce(totals[1], '0'), coalesce(totals[2], '0')) AS saved
    FROM repriced_notes LEFT JOIN contents USING (doc_name)
)
SELECT doc_name, unnest([1, 2, 3]) AS step, note_no, unnest(['reopen', 'save', 'submit']) AS operation,
       unnest(['{"docstatus":0}', saved, '{"docstatus":1}']) AS body
FROM notes
