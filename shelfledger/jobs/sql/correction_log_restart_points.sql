-- uses: correction_log_report, log_messages
WITH runs AS (
    SELECT file_path, count(seconds) AS completed,
           coalesce(list(doc_position) FILTER (seconds IS NOT NULL), []) AS done,
           count(*) FILTER (cn_name IS NOT NULL AND si_name IS NULL) AS half_posted,
           -coalesce(sum(cn_total), 0) - coalesce(sum(si_total), 0) AS excess
    FROM correction_log_report
    GROUP BY ALL
), footers AS (
    SELECT file_path, arg_max(split_part(line_text, '=', 2), seq)::DECIMAL(38, 18) AS stated
    FROM input_files
    WHERE file_kind = 'run_log' AND regexp_full_match(line_text, 'Total Excess Billed = +-?\d{1,12}(\.\d+)? *')
    GROUP BY ALL
)
SELECT file_path, planned, completed,
       list_min([p FOR p IN range(1, planned + 1) IF NOT list_contains(done, p)]) AS resume_at, half_posted,
       CASE WHEN stated IS NULL THEN 'missing'
            WHEN abs(stated - excess) <= 0.005 THEN 'agrees' ELSE 'differs' END AS footer
FROM runs
JOIN (SELECT file_path, max(planned) AS planned FROM log_messages GROUP BY ALL) USING (file_path)
LEFT JOIN footers USING (file_path)
