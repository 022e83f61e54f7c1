-- uses: csv_rows, routed, records=csv_records, screened
SELECT * FROM dead_rows
UNION ALL BY NAME
SELECT person_id, source_file,
    if(layout = 'unreadable', 'Unreadable file',
        'Unsupported columns in ' || source_file || ': ['
            || array_to_string(['''' || h || '''' FOR h IN header], ', ') || ']') AS reason
FROM routed
WHERE layout IN ('unreadable', 'unsupported')
UNION ALL BY NAME
SELECT person_id, source_file, reason, c[1] AS type, c[2] AS date_raw, c[3] AS time_raw,
    c[4] AS field1, c[5] AS field2, c[6] AS field3, c[7] AS notes
FROM (
    SELECT person_id, source_file, reason,
        if(layout = 'unified', as_typed, [type, date_raw, time_raw, field1, field2, field3, notes])
            AS c
    FROM screened
    WHERE reason IS NOT NULL
)
