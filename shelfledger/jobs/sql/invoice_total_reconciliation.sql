SELECT coalesce(doc_name, parent) AS doc_name,
       CASE WHEN i.doc_name IS NULL THEN 'no_header' WHEN parent IS NULL THEN 'no_lines'
            WHEN grand_total IS DISTINCT FROM coalesce(gross, 0) OR net_total IS DISTINCT FROM coalesce(net, 0)
            THEN 'totals_differ' END AS problem,
       coalesce(n, 0) AS line_count, grand_total, coalesce(gross, 0)::DECIMAL(28, 6) AS lines_gross,
       net_total, coalesce(net, 0)::DECIMAL(28, 6) AS lines_net
FROM invoices i
FULL JOIN (SELECT parent, count(*) AS n, sum(amount) AS gross, sum(net_amount) AS net FROM invoice_lines GROUP BY ALL)
       ON parent = i.doc_name
WHERE problem IS NOT NULL
