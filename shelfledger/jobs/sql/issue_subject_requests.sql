-- uses: csv_records, tag_issue_subjects
WITH standing AS (
    SELECT cell[1] AS name, cell[2] AS raised_by, seq FROM csv_records
    WHERE file_kind = 'issues' AND cell[1] IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY name)
), own AS (
    SELECT name, row_number() OVER (ORDER BY seq) AS issue_no FROM standing WHERE raised_by = 'app@stores.example'
)
SELECT name, issue_no, (issue_no - 1) // 50 AS batch_no, 'PUT' AS method, '/api/resource/Issue/' || name AS path,
       to_json({'subject': subject})::VARCHAR AS body
FROM own JOIN tag_issue_subjects USING (name)
WHERE tagged
