SELECT DISTINCT p.seq, p.item_request, r.destination,
       (date_diff('microsecond', r.creation, p.picked_at) * 0.000001)::DECIMAL(18, 6) AS wait_seconds
FROM picks p JOIN item_requests r ON r.doc_name = p.item_request
WHERE p.picked_at BETWEEN r.creation AND r.creation + INTERVAL 24 HOUR
