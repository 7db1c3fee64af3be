-- uses: correct_invoice_prices, correct_credit_note_prices
SELECT audit, count(c.doc_name) AS wrong_documents, coalesce(sum(c.wrong_lines), 0)::BIGINT AS wrong_lines,
       coalesce(sum(c.cn_total), 0)::DECIMAL(28, 2) AS cn_total,
       coalesce(sum(c.si_total), 0)::DECIMAL(28, 2) AS si_total,
       coalesce(sum(c.excess_billed), 0)::DECIMAL(28, 2) AS excess_billed
FROM (VALUES ('invoices'), ('credit_notes')) audits(audit)
LEFT JOIN (SELECT 'invoices' AS audit, * FROM correct_invoice_prices
           UNION ALL
           SELECT 'credit_notes', * FROM correct_credit_note_prices) c USING (audit)
GROUP BY audit
