-- uses: checked_picks
WITH accepted AS (
    SELECT *, count(*) OVER same_line AS calls, min(seq) OVER same_line AS first_seq,
           arg_max(qty, seq) OVER same_line AS last_qty
    FROM checked_picks
    WHERE verdict = 'accepted'
    WINDOW same_line AS (PARTITION BY container, item_request)
    QUALIFY seq = first_seq
), stored AS (
    SELECT doc_name AS container, generate_subscripts(container_lines, 1)::INT AS line_no,
           unnest(container_lines, recursive := true)
    FROM containers
)
SELECT s.* REPLACE (coalesce(a.last_qty, s.qty) AS qty)
FROM stored s LEFT JOIN accepted a ON a.container = s.container AND a.item_request = s.item_request_ref
UNION ALL
SELECT a.container, (len(c.container_lines) + row_number() OVER (PARTITION BY a.container ORDER BY seq))::INT,
       item, item_name, if(calls = 1, picked, last_qty), qty, requested_product_code, item_request,
       number_of_packages, item_mrp, CASE WHEN express_checkout = '1' THEN picked END
FROM accepted a
JOIN containers c ON c.doc_name = a.container
ANTI JOIN stored s ON a.container = s.container AND a.item_request = s.item_request_ref
