-- The lines that the audit of the window corrects.
-- uses: priced_lines, audit_candidates
SELECT * FROM priced_lines
WHERE is_wrong
  AND (parent IN (SELECT doc_name FROM audit_candidates)
       OR is_return = 1 AND (creation + INTERVAL 330 MINUTE)::DATE IN ('2023-03-20', '2023-03-21'))
