-- Every file with its layout. Reads csv_rows.
WITH readable AS (
    SELECT file_id, arg_min(cells, record_no) AS header, max(record_no) AS records
    FROM csv_rows
    GROUP BY file_id
    HAVING bool_and(well_quoted)
),
named AS (
    SELECT *, lower(source_file) AS name,
        [lower(regexp_replace(h, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) FOR h IN header]
            AS names
    FROM export_files LEFT JOIN readable USING (file_id)
)
SELECT * EXCLUDE (content),
    CASE
        WHEN name LIKE 'sleep%' AND names @> ['date', 'sleep_minutes'] THEN 'sleep'
        WHEN name LIKE 'caffeine%' AND names @> ['timestamp', 'caffeine_mg'] THEN 'caffeine'
        WHEN name LIKE 'workout%' AND names @> ['date', 'duration_minutes'] THEN 'workout'
        WHEN name LIKE 'nutrition%' AND names @> ['date', 'calories', 'protein_g'] THEN 'nutrition'
    END AS resembles,
    CASE
        WHEN source_file NOT LIKE '%.csv' OR source_file LIKE '%/%' THEN 'ignored'
        WHEN header IS NULL THEN 'unreadable'
        WHEN names @> ['type', 'date', 'time', 'field1', 'field2', 'field3', 'notes'] THEN 'unified'
        WHEN name = resembles || '.csv' THEN resembles
        ELSE 'unsupported'
    END AS layout
FROM named
