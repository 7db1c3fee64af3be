-- uses: priced_lines
WITH items AS (
    SELECT customer_name, item_code, count(*) AS wrong_lines,
           round(sum(units * (rate - list_rate)), 2)::DECIMAL(28, 2) AS excess
    FROM priced_lines
    WHERE docstatus = 1 AND customer_name IS NOT NULL AND qty IS NOT NULL AND rate <> list_rate
    GROUP BY ALL
)
SELECT customer_name, row_number() OVER (PARTITION BY customer_name ORDER BY excess DESC, item_code)::INT AS item_rank,
       item_code, wrong_lines, excess
FROM items
WHERE excess > 0
QUALIFY item_rank <= 5
