-- uses: roads
WITH RECURSIVE routes(source, destination, km) USING KEY (source, destination) AS (
    SELECT DISTINCT source, source, 0::DECIMAL(28, 3) FROM roads
    UNION ALL
    (SELECT r.source, leg.destination, min(r.km + leg.km)
     FROM routes r
     JOIN roads leg ON leg.source = r.destination AND leg.km >= 0
     LEFT JOIN recurring.routes known ON known.source = r.source AND known.destination = leg.destination
     WHERE known.km IS NULL OR r.km + leg.km < known.km
     GROUP BY ALL)
)
SELECT source, destination, if(roads.km >= 0, roads.km, NULL) AS direct_km, routes.km AS route_km
FROM roads LEFT JOIN routes USING (source, destination)
