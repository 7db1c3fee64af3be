WITH trades AS (
    SELECT line_id, parent, customer_name, item_code, qty, rate, creation, is_return
    FROM invoice_lines JOIN invoices ON doc_name = parent
    WHERE docstatus = 1 AND customer_name IS NOT NULL AND item_code IS NOT NULL
      AND NOT regexp_full_match(coalesce(print_note_reference, ''), '(?s)Wrong Price Adjust (CN|SI) of \[.+\]')
      AND (is_return = 0 AND qty > 0 OR is_return = 1 AND qty < 0)
), traced AS (
    SELECT *, last_value(if(is_return = 0, {'id': line_id, 'rate': rate}, NULL) IGNORE NULLS) OVER so_far AS sale,
           sum(qty) OVER so_far AS net_qty
    FROM trades
    WINDOW so_far AS (PARTITION BY customer_name, item_code ORDER BY creation, is_return, line_id)
)
SELECT line_id, parent, customer_name, item_code, qty, rate, sale.id AS sale_line_id, sale.rate AS sale_rate,
       (-qty::DECIMAL(38, 3) * (rate - sale.rate))::DECIMAL(28, 2) AS excess_credit, net_qty::DECIMAL(28, 3) AS net_qty
FROM traced
WHERE is_return = 1
