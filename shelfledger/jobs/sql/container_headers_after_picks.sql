-- uses: checked_picks
WITH headers AS (
    SELECT doc_name, availability_status, destination_type, destination, destination_name, picker,
           source_warehouse, sk_block, session_id, NULL::BIGINT AS seq
    FROM containers
    UNION ALL
    SELECT container, container_status, destination_type, destination, destination_name, picker,
           source_warehouse, sk_block, session_id, seq
    FROM checked_picks WHERE verdict = 'accepted'
)
SELECT * EXCLUDE (seq),
       (SELECT count(*) FROM checked_picks WHERE container = doc_name AND verdict = 'accepted') AS accepted_picks,
       (SELECT count(*) FROM checked_picks WHERE container = doc_name AND verdict <> 'accepted') AS refused_picks
FROM headers
QUALIFY row_number() OVER (PARTITION BY doc_name ORDER BY seq DESC NULLS LAST) = 1
