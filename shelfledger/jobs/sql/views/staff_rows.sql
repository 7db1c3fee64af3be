-- uses: csv_records
SELECT seq, cell[list_position(header, 'store_id')] AS store_id,
       cell[list_position(header, 'am_id')] AS am_id, cell[list_position(header, 'am')] AS am,
       cell[list_position(header, 'am_ph')] AS am_ph, cell[list_position(header, 'sae_id')] AS sae_id,
       cell[list_position(header, 'sae')] AS sae, cell[list_position(header, 'sae_ph')] AS sae_ph
FROM csv_records
WHERE file_kind = 'staff'
