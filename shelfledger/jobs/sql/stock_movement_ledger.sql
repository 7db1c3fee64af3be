-- uses: json_records
WITH vouchers AS (
    SELECT seq, doc ->> 'voucher_doc' AS voucher_doc, doc ->> 'warehouse' AS warehouse,
           (doc ->> 'posted_ms')::BIGINT AS posted_ms,
           json_extract(doc, '$.legs[*]') AS legs, json_extract(doc, '$.items[*]') AS items
    FROM json_records
    WHERE file_kind = 'movements'
    QUALIFY seq = min(seq) OVER (PARTITION BY line_text)
), legs AS (
    SELECT seq, place, leg ->> 'operation' AS sign, leg ->> 'field' AS bucket
    FROM (SELECT seq, unnest(legs) AS leg, generate_subscripts(legs, 1) AS place FROM vouchers)
    QUALIFY place = max(place) OVER (PARTITION BY seq, bucket)
        AND bool_and(coalesce(sign IN ('+', '-') AND bucket IN (
                'sk_inwarding', 'sk_putaway_in_progress', 'sk_hold_reverse_putaway_qty', 'sk_in_shelf',
                'sk_reserved', 'sk_picked', 'sk_out_for_delivery', 'discrepancy'), false)) OVER (PARTITION BY seq)
), items AS (
    SELECT seq, item ->> 'item_code' AS item_code, (item ->> 'qty')::DECIMAL(18, 3) AS qty
    FROM (SELECT seq, unnest(items) AS item FROM vouchers)
)
SELECT voucher_doc, warehouse, item_code, bucket, sum(if(sign = '-', -qty, qty))::DECIMAL(28, 3) AS delta,
       min(posted_ms) AS posted_ms
FROM vouchers JOIN legs USING (seq) JOIN items USING (seq)
WHERE voucher_doc IS NOT NULL AND warehouse IS NOT NULL AND item_code IS NOT NULL AND qty > 0
GROUP BY ALL
