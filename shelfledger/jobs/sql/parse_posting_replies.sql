-- uses: json_records
SELECT seq, doc ->> 'request_key' AS request_key, fields[1] AS document,
       try_cast(regexp_extract(fields[3], '(?:^| )(-?\d{1,12}(?:\.\d+)?)$', 1) AS DECIMAL(18, 6)) AS grand_total
FROM (SELECT *, string_split(doc ->> 'body', ' | ') AS fields FROM json_records WHERE file_kind = 'responses')
WHERE (doc ->> 'job') = 'invoice_post' AND (doc ->> 'status') = '200'
