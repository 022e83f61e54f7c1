-- One Bronze row for each delivered event. Reads screened.
SELECT person_id, event_id, source_file, type, date_raw, time_raw, field1, field2, field3, notes,
    received_at
FROM screened
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY person_id, event_id ORDER BY received_at, source_file, file_id, record_no
) = 1
