WITH marked AS (
    SELECT *, coalesce(picked_at - lag(picked_at) OVER (PARTITION BY picker ORDER BY picked_at, seq)
                       > INTERVAL 15 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM picks WHERE picker IS NOT NULL)
)
SELECT picker, min(picked_at) AS first_pick, max(picked_at) AS last_pick, count(*) AS pick_count,
       coalesce(sum(picked), 0)::DECIMAL(28, 3) AS picked_qty, count(*) FILTER (picked < qty) AS short_picks
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY picker ORDER BY picked_at, seq) AS session FROM marked)
GROUP BY picker, session
