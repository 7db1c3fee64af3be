-- uses: csv_records
SELECT '+91' || cell[3] AS phone_number, first(cell[2] ORDER BY seq) AS name,
       coalesce(list(cell[1] ORDER BY seq) FILTER (cell[1] IS NOT NULL), []) AS stores, 'SAE' AS role
FROM csv_records
WHERE file_kind = 'user_stores' AND cell[3] IS NOT NULL
GROUP BY phone_number
