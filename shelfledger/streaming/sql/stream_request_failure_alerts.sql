-- uses: attempts
SELECT job, time_bucket(INTERVAL 5 MINUTE, epoch_ms(started_ms)) AS window_start, count(*) AS requests,
       count(*) FILTER (failed) AS failures, requests >= 10 AND 4 * failures >= requests AS alert
FROM attempts
WHERE started_ms IS NOT NULL
GROUP BY job, window_start
