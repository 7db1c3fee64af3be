-- The last routing answer for each ordered pair.
-- uses: csv_records
SELECT cell[1] AS source, cell[2] AS destination, CASE WHEN cell[3] = 'OK' THEN number[4]::DECIMAL(18, 3) END AS km
FROM csv_records
WHERE file_kind = 'road_distances' AND cell[1] || cell[2] IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY source, destination)
