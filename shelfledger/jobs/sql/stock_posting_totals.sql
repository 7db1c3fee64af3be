-- uses: csv_records, json_records
WITH vouchers AS (
    SELECT f.seq > min(f.seq) OVER (PARTITION BY f.line_text) AS resent, doc ->> 'voucher_doc' AS voucher_doc,
           doc ->> 'warehouse' AS warehouse, coalesce(json_extract(doc, '$.items[*]'), []) AS items,
           [{'sign': leg ->> 'operation', 'bucket': leg ->> 'field'}
            FOR leg IN coalesce(json_extract(doc, '$.legs[*]'), [])] AS legs
    FROM input_files f LEFT JOIN json_records USING (seq)
    WHERE f.file_kind = 'movements'
), judged AS (
    SELECT 'putaways' AS job, 'PICK-A' AS warehouse, cell[2] AS item_code, number[3]::DECIMAL(18, 3) AS delta,
           CASE WHEN (cell[1] IN (SELECT cell[1] FROM csv_records WHERE file_kind = 'putaway_receipts')) IS NOT TRUE
                THEN 'skipped' WHEN item_code IS NULL OR delta IS NULL THEN 'rejected' END AS fate
    FROM csv_records WHERE file_kind = 'putaway_lines'
    UNION ALL
    SELECT 'reversals', 'PICK-A', cell[1], -whole[2]::DECIMAL(18, 3),
           CASE WHEN cell[1] IS NULL OR whole[2] IS NULL THEN 'rejected'
                WHEN seq < max(seq) FILTER (whole[2] IS NOT NULL) OVER (PARTITION BY cell[1]) THEN 'skipped' END
    FROM csv_records WHERE file_kind = 'stock_reversals'
    UNION ALL
    SELECT 'movements', warehouse, item ->> 'item_code',
           (item ->> 'qty')::DECIMAL(18, 3)
               * list_last([if(leg.sign = '+', 1, -1) FOR leg IN legs IF leg.bucket = 'sk_in_shelf']),
           CASE WHEN resent THEN 'skipped'
                WHEN voucher_doc IS NULL OR warehouse IS NULL THEN 'rejected'
                WHEN len(legs) > len([1 FOR leg IN legs IF leg.sign IN ('+', '-') AND leg.bucket IN (
                    'sk_inwarding', 'sk_putaway_in_progress', 'sk_hold_reverse_putaway_qty', 'sk_in_shelf',
                    'sk_reserved', 'sk_picked', 'sk_out_for_delivery', 'discrepancy')]) THEN 'rejected'
                WHEN len(items) = 0 THEN 'skipped'
                WHEN (item ->> 'item_code') IS NULL OR ((item ->> 'qty')::DECIMAL(18, 3) > 0) IS NOT TRUE
                THEN 'rejected'
                WHEN len(legs) = 0 THEN 'skipped' END
    FROM (SELECT *, unnest(if(len(items) = 0, [NULL], items)) AS item FROM vouchers)
), outcomes AS (
    SELECT job, delta,
           coalesce(fate, if(EXISTS (FROM bins b WHERE b.warehouse = j.warehouse AND b.item_code = j.item_code),
                             'posted', 'no_bin')) AS outcome
    FROM judged j
)
SELECT job, count(outcome) AS records_read, count(*) FILTER (outcome = 'posted') AS posted,
       count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'no_bin') AS no_bin,
       coalesce(sum(delta) FILTER (outcome = 'posted'), 0)::DECIMAL(28, 3) AS shelf_delta
FROM (SELECT unnest(['putaways', 'reversals', 'movements']) AS job) LEFT JOIN outcomes USING (job)
GROUP BY job
