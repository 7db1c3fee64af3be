SELECT row_number() OVER (ORDER BY creation DESC, doc_name) AS row_no, doc_name, customer_name, creation, grand_total,
       len([f FOR f IN recon_completed IF f = 0])::INT AS open_flags
FROM delivery_notes
WHERE open_flags > 0
QUALIFY row_no <= 1048575
