-- uses: csv_rows, routed, records=csv_records, screened
SELECT file_id, record_no, person_id, source_file,
    type, date_raw, time_raw, field1, field2, field3, notes
FROM screened
WHERE reason IS DISTINCT FROM 'Too many fields'
