WITH demand AS (
    SELECT *, sum(qty) OVER (PARTITION BY product_code ORDER BY creation, doc_name) AS upto
    FROM item_requests
    WHERE picking_status = 'Picking Requested' AND picklist_name IS NULL AND qty > 0
), supply AS (
    SELECT doc_name, item_code, variant_of AS product_code, sk_in_shelf AS qty,
           sum(sk_in_shelf) OVER (PARTITION BY variant_of ORDER BY item_code, doc_name) AS upto
    FROM bins JOIN item_master USING (item_code)
    WHERE warehouse = 'PICK-A' AND sk_in_shelf > 0 AND variant_of <> ''
), taken AS (
    SELECT d.doc_name AS item_request, s.doc_name AS bin_name, destination, product_code, item_code,
           (least(d.upto, s.upto) - greatest(d.upto - d.qty, s.upto - s.qty))::DECIMAL(18, 3) AS qty
    FROM demand d JOIN supply s USING (product_code)
    WHERE d.upto - d.qty < s.upto AND s.upto - s.qty < d.upto
)
SELECT * FROM taken
UNION ALL
SELECT doc_name, NULL, destination, product_code, NULL,
       (d.qty - (SELECT coalesce(sum(t.qty), 0) FROM taken t WHERE item_request = doc_name))::DECIMAL(18, 3) AS unmet
FROM demand d
WHERE unmet > 0
