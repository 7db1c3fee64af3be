-- uses: validate_picks, container_headers_after_picks
SELECT container, accepted_picks, count(*) FILTER (verdict = 'wrong_destination') AS wrong_destination,
       count(*) FILTER (verdict = 'wrong_block') AS wrong_block,
       refused_picks - wrong_destination - wrong_block AS other_refusals,
       max(seq) FILTER (verdict = 'accepted') AS last_seq, destination, sk_block
FROM validate_picks JOIN container_headers_after_picks ON doc_name = container
GROUP BY container, accepted_picks, refused_picks, destination, sk_block
