-- Distinct response lines.
-- uses: json_records
SELECT seq, doc ->> 'job' AS job, doc ->> 'request_key' AS request_key, (doc ->> 'status')::INT AS status,
       doc ->> 'body' AS body, (doc ->> 'started_ms')::BIGINT AS started_ms,
       (doc ->> 'finished_ms')::BIGINT - started_ms AS ms, status IS DISTINCT FROM 200 AS failed
FROM json_records
WHERE file_kind = 'responses'
QUALIFY seq = min(seq) OVER (PARTITION BY line_text)
