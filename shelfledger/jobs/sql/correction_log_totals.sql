-- uses: correction_log_report
SELECT *, (-(cn_total + si_total))::DECIMAL(28, 2) AS excess_billed
FROM (SELECT file_path, count(e.wrong_lines) AS wrong_documents,
             coalesce(sum(e.wrong_lines), 0)::BIGINT AS wrong_lines,
             round(coalesce(sum(e.cn_total), 0), 2)::DECIMAL(28, 2) AS cn_total,
             round(coalesce(sum(e.si_total), 0), 2)::DECIMAL(28, 2) AS si_total
      FROM correction_log_report e
      GROUP BY file_path)
