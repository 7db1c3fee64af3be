-- uses: wrong_lines
SELECT parent AS doc_name, customer_name, count(*) AS wrong_lines,
       round(sum(units * list_rate), 2)::DECIMAL(28, 2) AS cn_total,
       round(-sum(units * rate), 2)::DECIMAL(28, 2) AS si_total,
       (-(cn_total + si_total))::DECIMAL(28, 2) AS excess_billed
FROM wrong_lines
WHERE is_return = 1
GROUP BY parent, customer_name
