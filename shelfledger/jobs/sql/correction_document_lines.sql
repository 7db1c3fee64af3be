-- uses: wrong_lines
WITH legs AS (
    SELECT line_id, 'reversal' AS leg, parent, customer_name, ['CN', 'SI'][is_return + 1] AS doc_type, item_code,
           -qty AS qty, rate, retail_rate
    FROM wrong_lines
    UNION ALL
    SELECT line_id, 'rebill', parent, customer_name, ['SI', 'CN'][is_return + 1], item_code,
           qty, list_rate, list_retail_rate
    FROM wrong_lines
)
SELECT line_id, leg, parent AS original, customer_name, doc_type,
       'Wrong Price Adjust ' || doc_type || ' of [' || parent || ']' AS print_note_reference,
       item_code, qty, rate, retail_rate
FROM legs
