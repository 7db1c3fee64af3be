-- uses: csv_records
SELECT seq, file_path, cell[1] AS location, number[2]::DOUBLE AS lat, number[3]::DOUBLE AS lng,
       coalesce(lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180, false) AS on_globe
FROM csv_records
WHERE file_kind = 'store_locations'
