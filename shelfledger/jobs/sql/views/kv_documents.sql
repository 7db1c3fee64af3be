-- Key-value items with their attributes as JSON, null where unreadable.
SELECT *, CASE WHEN json_valid(attrs) AND ltrim(attrs) LIKE '{%' THEN attrs::JSON END AS doc
FROM kv_export
