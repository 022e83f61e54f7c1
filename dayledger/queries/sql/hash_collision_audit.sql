-- uses: records=unified_records, screened
SELECT person_id, event_id, event_text,
    count(DISTINCT [type, date_raw, time_raw, field1, field2, field3, notes]) AS variants,
    count(DISTINCT [file_id, record_no]) AS records
FROM screened
WHERE reason IS NULL
GROUP BY ALL
HAVING variants > 1
