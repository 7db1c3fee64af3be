-- uses: locations, roads
WITH stores AS (
    SELECT file_path, location, row_number() OVER (PARTITION BY file_path ORDER BY min(seq)) - 1 AS n
    FROM locations
    WHERE location IS NOT NULL
    GROUP BY file_path, location
)
SELECT file_path, a.n AS source_no, b.n AS destination_no, a.location AS source, b.location AS destination
FROM stores a
JOIN stores b USING (file_path)
LEFT JOIN roads r ON r.source = a.location AND r.destination = b.location
QUALIFY count(r.source) OVER (PARTITION BY file_path ORDER BY a.n DESC, b.n DESC) = 0
