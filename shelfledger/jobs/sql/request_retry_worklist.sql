-- uses: attempts
SELECT job, request_key, count(*) OVER request AS attempts, status AS last_status, body AS last_body,
       started_ms AS last_started_ms
FROM attempts
WHERE job IS NOT NULL AND request_key IS NOT NULL
WINDOW request AS (PARTITION BY job, request_key)
QUALIFY bool_and(failed) OVER request AND row_number() OVER (request ORDER BY started_ms DESC NULLS LAST, seq DESC) = 1
