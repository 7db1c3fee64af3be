-- uses: priced_delivery_lines
SELECT * FROM delivery_notes
WHERE creation + INTERVAL 330 MINUTE >= '2023-03-20' AND creation + INTERVAL 330 MINUTE < '2023-03-21 15:03:12.433'
  AND list_contains(recon_completed, 0)
  AND doc_name NOT IN (SELECT doc_name FROM priced_delivery_lines
                       WHERE qty IS NULL OR list_rate IS NULL OR list_retail_rate IS NULL)
