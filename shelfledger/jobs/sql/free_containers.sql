-- uses: csv_records
WITH listed AS (SELECT cell[1] AS doc_name FROM csv_records WHERE file_kind = 'containers_to_free')
SELECT doc_name, false AS freed, len(container_lines)::INT AS line_count, * EXCLUDE (doc_name, container_lines)
FROM containers ANTI JOIN listed USING (doc_name)
UNION ALL BY NAME
SELECT doc_name, true AS freed, 0 AS line_count, 'Free' AS availability_status, 'No' AS is_adhoc, 0 AS container_weight
FROM containers SEMI JOIN listed USING (doc_name)
