WITH shelves AS (
    SELECT item_code, coalesce(sum(sk_in_shelf), 0) AS shelf FROM bins WHERE warehouse LIKE 'PICK-%' GROUP BY ALL
), sales AS (
    SELECT item_code, sum(qty) AS sold
    FROM invoice_lines JOIN invoices ON doc_name = parent
    WHERE docstatus = 1 AND (creation + INTERVAL 330 MINUTE)::DATE BETWEEN '2023-03-20' AND '2023-04-16'
    GROUP BY ALL
)
SELECT item_code, shelf::DECIMAL(28, 3) AS shelf_qty, coalesce(sold, 0)::DECIMAL(28, 3) AS sold_qty,
       CASE WHEN sold > 0 THEN 28 * greatest(shelf, 0) / sold END AS days_of_cover
FROM shelves LEFT JOIN sales USING (item_code)
