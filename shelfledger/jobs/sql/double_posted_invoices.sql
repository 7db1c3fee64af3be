WITH contents AS (
    SELECT parent, to_json(list((item_code, qty, rate) ORDER BY item_code, qty, rate)) AS content
    FROM invoice_lines
    GROUP BY ALL
)
SELECT doc_name, lag(doc_name) OVER twins AS repeats, customer_name,
       (date_diff('microsecond', lag(creation) OVER twins, creation) * 0.000001)::DECIMAL(18, 6) AS gap_seconds,
       grand_total
FROM invoices JOIN contents ON parent = doc_name
WHERE docstatus = 1 AND customer_name IS NOT NULL
WINDOW twins AS (PARTITION BY customer_name, is_return, content ORDER BY creation, doc_name)
QUALIFY gap_seconds <= 3600
