-- uses: locations, roads
WITH RECURSIVE routes(location, km, depot) USING KEY (location) AS (
    SELECT DISTINCT arg_min(location, seq), 0::DECIMAL(28, 3), arg_min(location, seq)
    FROM locations WHERE location IS NOT NULL GROUP BY file_path
    UNION ALL
    (SELECT leg.destination, r.km + leg.km, r.depot
     FROM routes r
     JOIN roads leg ON leg.source = r.location AND leg.km >= 0
     LEFT JOIN recurring.routes known ON known.location = leg.destination
     WHERE known.location IS NULL OR (r.km + leg.km, r.depot) < (known.km, known.depot)
     QUALIFY row_number() OVER (PARTITION BY leg.destination ORDER BY r.km + leg.km, r.depot) = 1)
)
SELECT DISTINCT location, depot, km AS road_km
FROM locations LEFT JOIN routes USING (location)
WHERE location IS NOT NULL
