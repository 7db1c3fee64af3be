-- uses: priced_lines
SELECT customer_name, count(*) AS audited_lines, count(*) FILTER (is_unpriced) AS unpriced_lines,
       count(*) FILTER (is_wrong) AS wrong_lines,
       round(coalesce(sum(units * (rate - list_rate)) FILTER (is_wrong), 0), 2)::DECIMAL(28, 2) AS excess_billed
FROM priced_lines
GROUP BY ALL
