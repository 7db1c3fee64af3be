WITH RECURSIVE details AS (
    SELECT DISTINCT product_code AS barcode, product_identifier AS alias
    FROM catalog_sources
    WHERE source_table = 'product_details' AND product_code IS NOT NULL AND product_identifier IS NOT NULL
), reached AS (
    SELECT alias, alias AS origin FROM details
    UNION
    SELECT b.alias, r.origin
    FROM reached r JOIN details a USING (alias) JOIN details b USING (barcode)
    WHERE r.origin < b.alias
), members AS (
    SELECT alias, min(origin) AS cluster_alias FROM reached GROUP BY ALL
), sizes AS (
    SELECT cluster_alias, count(DISTINCT alias) AS aliases, count(DISTINCT barcode) AS barcodes
    FROM members JOIN details USING (alias)
    GROUP BY ALL
)
SELECT alias, cluster_alias, aliases, barcodes FROM members JOIN sizes USING (cluster_alias)
