-- uses: attempts
SELECT job, count(*) AS requests, count(*) FILTER (NOT failed) AS successes, count(*) FILTER (failed) AS failures,
       if(job = 'order_item', failures, 0) AS no_stock, count(DISTINCT request_key) FILTER (failed) AS failed_keys,
       (sum(ms + 5) FILTER (ms >= 0) // sum(10) FILTER (ms >= 0) * 0.01)::DECIMAL(18, 2) AS mean_seconds
FROM attempts
GROUP BY job
