-- uses: priced_lines
SELECT line_id, parent, customer_name, item_code, qty, rate, retail_rate, list_rate, list_retail_rate
FROM priced_lines
WHERE rate IS DISTINCT FROM list_rate OR retail_rate IS DISTINCT FROM list_retail_rate
