-- uses: repriced_notes, reprice_delivery_notes
SELECT doc_name, customer_name, count(line_no) AS line_count, count(*) FILTER (price_changed) AS changed_lines,
       grand_total AS total_before,
       round(coalesce(sum(qty::DECIMAL(28, 3) * rate), 0), 2)::DECIMAL(28, 2) AS total_after,
       (grand_total - total_after)::DECIMAL(28, 6) AS delta
FROM repriced_notes LEFT JOIN reprice_delivery_notes USING (doc_name)
GROUP BY doc_name, customer_name, grand_total
