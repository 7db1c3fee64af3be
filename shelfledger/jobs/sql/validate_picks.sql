WITH RECURSIVE calls AS MATERIALIZED (
    SELECT p.*, row_number() OVER (PARTITION BY p.container ORDER BY p.seq) AS turn,
           r.doc_name AS request, r.destination AS request_destination, i.item_code, i.has_variants, i.variant_of
    FROM (SELECT DISTINCT * FROM picks) p
    LEFT JOIN item_requests r ON r.doc_name = p.item_request
    LEFT JOIN item_master i ON i.item_code = p.item
), states AS (
    SELECT doc_name AS container, 0::BIGINT AS turn, NULL::VARCHAR AS outcome, destination, sk_block FROM containers
    UNION ALL
    SELECT container, turn, checked, if(checked = 'accepted', destination, held_destination),
           if(checked = 'accepted', sk_block, held_block)
    FROM (SELECT c.*, s.destination AS held_destination, s.sk_block AS held_block,
                 CASE WHEN c.request IS NULL THEN 'unknown_request'
                      WHEN s.destination <> '' AND s.destination IS DISTINCT FROM c.request_destination
                      THEN 'wrong_destination'
                      WHEN s.sk_block <> '' AND s.sk_block IS DISTINCT FROM c.sk_block THEN 'wrong_block'
                      WHEN c.item_code IS NULL THEN 'unknown_item'
                      WHEN c.has_variants = 1 THEN 'template_item'
                      WHEN c.variant_of IS DISTINCT FROM c.requested_product_code THEN 'wrong_product'
                      WHEN c.qty IS NULL OR c.picked IS NULL THEN 'no_quantity'
                      ELSE 'accepted' END AS checked
          FROM states s JOIN calls c ON c.container = s.container AND c.turn = s.turn + 1)
)
SELECT seq, container, item_request, coalesce(outcome, 'unknown_container') AS verdict
FROM calls LEFT JOIN states USING (container, turn)
