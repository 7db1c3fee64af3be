-- uses: delivery_lines
WITH requests AS (
    SELECT *, (SELECT coalesce(sum(l.qty), 0) FROM delivery_lines l
               WHERE l.item_request = r.doc_name AND l.docstatus = 1 AND l.qty > 0) AS delivered
    FROM item_requests r
    WHERE qty > 0 AND coalesce(picking_status, '') <> 'Cancelled'
)
SELECT destination, date_trunc('week', creation + INTERVAL 330 MINUTE)::DATE AS week_start, count(*) AS requests,
       count(*) FILTER (delivered >= qty) AS filled_requests, count(*) FILTER (delivered = 0) AS unfilled_requests,
       sum(qty)::DECIMAL(28, 3) AS requested_qty, sum(least(qty, delivered))::DECIMAL(28, 3) AS filled_qty,
       filled_qty / requested_qty AS fill_rate
FROM requests
GROUP BY destination, week_start
