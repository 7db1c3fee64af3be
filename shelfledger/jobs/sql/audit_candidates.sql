SELECT i.doc_name, i.customer_name, i.creation,
       coalesce((n.creation + INTERVAL 330 MINUTE)::DATE IN ('2023-03-20', '2023-03-21'), false) AS via_delivery,
       coalesce(i.dsd_reference <> ''
                AND (i.creation + INTERVAL 330 MINUTE)::DATE IN ('2023-03-20', '2023-03-21'), false) AS via_dsd
FROM invoices i LEFT JOIN delivery_notes n ON n.doc_name = i.delivery_challan
WHERE i.is_return = 0 AND (via_delivery OR via_dsd)
