SELECT parent, idx, line_id, item_code, qty, rate, count(*) OVER (PARTITION BY parent, idx) - 1 AS displaced
FROM invoice_lines
QUALIFY line_id = max(line_id) OVER (PARTITION BY parent, idx)
