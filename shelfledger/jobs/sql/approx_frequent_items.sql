SELECT item_code, count(*) AS approx_lines, (SELECT count(item_code) FROM invoice_lines) AS total_lines
FROM invoice_lines
WHERE item_code IS NOT NULL
GROUP BY item_code
HAVING count(*) * 500 >= (SELECT count(item_code) FROM invoice_lines)
