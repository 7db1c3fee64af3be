-- uses: locations, roads
SELECT a.file_path, a.seq AS source_seq, b.seq AS destination_seq, a.location AS source, b.location AS destination,
       r.km AS road_km,
       CASE WHEN a.on_globe AND b.on_globe THEN 2 * 6371 * asin(least(1, sqrt(
           sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2))) END AS great_circle_km
FROM locations a
JOIN locations b USING (file_path)
LEFT JOIN roads r ON r.source = a.location AND r.destination = b.location
