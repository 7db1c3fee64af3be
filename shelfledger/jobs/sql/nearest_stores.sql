-- uses: locations
WITH stores AS (
    SELECT * FROM locations WHERE on_globe AND location IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY location)
), distances AS (
    SELECT a.location, b.location AS neighbor, 2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2))) AS km
    FROM stores a JOIN stores b ON a.location <> b.location
)
SELECT location, row_number() OVER (PARTITION BY location ORDER BY round(km, 6), neighbor)::INT AS neighbor_rank,
       neighbor, km
FROM distances
QUALIFY neighbor_rank <= 5
