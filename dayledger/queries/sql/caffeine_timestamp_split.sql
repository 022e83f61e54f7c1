-- uses: records=caffeine_records, screened
SELECT DISTINCT file_id, record_no AS line_no, person_id, date_raw, time_raw, parsed FROM screened
