-- uses: csv_records
WITH waves AS (
    SELECT seq, alias, row_number() OVER (PARTITION BY alias ORDER BY seq DESC) - 1 AS wave,
           count(*) OVER (PARTITION BY alias) AS size, min(seq) OVER (PARTITION BY alias) AS first_seq
    FROM (SELECT seq, cell[list_position(header, 'alias')] AS alias FROM csv_records WHERE file_kind = 'new_variants')
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY wave ORDER BY size DESC, first_seq) - 1 AS place FROM waves
)
SELECT seq, alias, wave, dense_rank() OVER (ORDER BY wave, place // 600) - 1 AS batch_no, (place % 600)::INT AS slot
FROM placed
