-- uses: publish_inventory, live_inventory
SELECT variant_id,
       CASE WHEN a.warehouse IS NULL THEN 'missing' WHEN b.warehouse IS NULL THEN 'orphan'
            WHEN a.available_qty IS DISTINCT FROM b.available_qty OR a.reserved_qty IS DISTINCT FROM b.reserved_qty
            THEN 'stale' END AS problem,
       b.available_qty AS bin_available, b.reserved_qty AS bin_reserved,
       a.available_qty AS app_available, a.reserved_qty AS app_reserved
FROM (SELECT * FROM publish_inventory WHERE published) b
FULL JOIN (SELECT * FROM live_inventory WHERE warehouse = 'HUB-A') a USING (variant_id)
WHERE problem IS NOT NULL
