SELECT c.doc_name AS container, line_no, item, c.qty, item_request_ref,
       CASE WHEN r.doc_name IS NULL THEN 'unknown_request' WHEN availability_status = 'Free' THEN 'container_is_free'
            WHEN c.destination IS DISTINCT FROM r.destination THEN 'other_destination' END AS problem,
       c.destination AS container_destination, r.destination AS request_destination
FROM (SELECT *, generate_subscripts(container_lines, 1)::INT AS line_no, unnest(container_lines, recursive := true)
      FROM containers) c
LEFT JOIN item_requests r ON r.doc_name = item_request_ref
WHERE problem IS NOT NULL
