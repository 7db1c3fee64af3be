-- uses: log_messages
WITH parsed AS (
    SELECT *, regexp_extract(message, '^Wrong items (\d+)$', 1) AS wrong,
           regexp_extract(message, '^(CN|Correct SI) creation completed - \[(.*)\]: Grand Total = (-?\d+(?:\.\d+)?)$',
                          ['kind', 'name', 'total']) AS created,
           regexp_extract(message, '^Completed in (\d+):(\d\d):(\d\d(?:\.\d+)?)', ['h', 'm', 's']) AS took
    FROM log_messages
)
SELECT file_path, doc_position,
       arg_max(doc, seq) FILTER (message = 'Started') AS document,
       (arg_max(wrong, seq) FILTER (wrong <> ''))::BIGINT AS wrong_lines,
       arg_max(created.name, seq) FILTER (created.kind = 'CN') AS cn_name,
       (arg_max(created.total, seq) FILTER (created.kind = 'CN'))::DECIMAL(18, 6) AS cn_total,
       arg_max(created.name, seq) FILTER (created.kind = 'Correct SI') AS si_name,
       (arg_max(created.total, seq) FILTER (created.kind = 'Correct SI'))::DECIMAL(18, 6) AS si_total,
       arg_max(try_cast(took.h AS INT) * 3600 + try_cast(took.m AS INT) * 60 + try_cast(took.s AS DECIMAL(18, 6)),
               seq)::DECIMAL(18, 6) AS seconds
FROM parsed
GROUP BY ALL
