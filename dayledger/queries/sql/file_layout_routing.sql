-- uses: csv_rows, routed
SELECT file_id, person_id, source_file, layout, array_to_string(header, '|') AS header, records
FROM routed
