-- uses: tax_reversal_credit_notes, csv_records
WITH notes AS (
    SELECT n.*, left(sha256(to_json([
               'tax reversal', 'FY24', file_path, customer_name, (-tcs)::VARCHAR,
               (row_number() OVER (PARTITION BY file_path, customer_name, tcs ORDER BY seq) - 1)::VARCHAR
           ])::VARCHAR), 32) AS note_id,
           [coalesce(rtrim(rtrim(amount::VARCHAR, '0'), '.'), 'null')
            FOR amount IN [tcs, grand_total_new, rounded_grand_total, retail_grand_total]] AS amounts
    FROM tax_reversal_credit_notes n JOIN csv_records USING (seq)
)
SELECT seq, 1 AS step, note_id, 'create_draft' AS operation,
       to_json({'customer': customer_name, 'is_return': 1, 'print_note_reference': print_note_reference,
                'source_warehouse': 'HUB-A', 'do_not_submit': true,
                'items': [{'item_code': 'TAX-ADJ', 'qty': -1}]})::VARCHAR AS body
FROM notes
UNION ALL
SELECT seq, 2, note_id, 'submit',
       printf('{"tcs":%s,"grand_total_new":%s,"rounded_grand_total":%s,"retail_grand_total":%s}',
              amounts[1], amounts[2], amounts[3], amounts[4])
FROM notes
