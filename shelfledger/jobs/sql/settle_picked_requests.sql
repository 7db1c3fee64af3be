-- uses: checked_picks
WITH settling AS (
    SELECT *, coalesce(item_mrp, 0) AS mrp, express_checkout = '1' AS express
    FROM checked_picks
    WHERE verdict = 'accepted'
      AND item_request IN (SELECT doc_name FROM item_requests WHERE picking_status = 'Picking Requested')
    QUALIFY seq = min(seq) OVER (PARTITION BY item_request)
)
SELECT item_request AS doc_name, if(express, 'Second Check Done', 'Picked') AS picking_status, seq AS pick_seq,
       item AS picked_item, picked AS picked_qty, container AS container_number, picked_at AS picked_time, picker,
       number_of_packages, mrp AS item_mrp, if(express, picked, NULL) AS second_check_qty,
       if(express, mrp, NULL) AS second_check_mrp, if(express, picker, NULL) AS second_check_user
FROM settling
