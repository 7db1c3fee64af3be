WITH RECURSIVE adjustments AS (
    SELECT doc_name, regexp_extract(print_note_reference, '^Wrong Price Adjust (CN|SI) of \[(.+)\]$', 2) AS corrects
    FROM invoices
    WHERE corrects <> ''
), rooted AS (
    SELECT doc_name, corrects AS root_name, 1::BIGINT AS depth
    FROM adjustments WHERE corrects NOT IN (SELECT doc_name FROM adjustments)
    UNION ALL
    SELECT a.doc_name, r.root_name, r.depth + 1 FROM adjustments a JOIN rooted r ON r.doc_name = a.corrects
)
SELECT doc_name, corrects, root_name, depth, coalesce(root_name IN (SELECT doc_name FROM invoices), false) AS root_found
FROM adjustments LEFT JOIN rooted USING (doc_name)
