-- The records of supported files, in canonical cells as delivered. Reads csv_rows and routed.
WITH by_name AS (
    SELECT file_id, record_no, map(list(name), list(cell)) AS c
    FROM (
        SELECT file_id, record_no, names[n] AS name, arg_max(coalesce(cells[n], ''), n) AS cell
        FROM (
            SELECT *, generate_subscripts(names, 1) AS n FROM routed JOIN csv_rows USING (file_id)
        )
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT file_id, record_no, person_id, source_file, received_at, layout,
    len(cells) > len(header) AS too_long,
    if(layout = 'unified', c['type'], layout) AS type,
    if(layout = 'caffeine', c['timestamp'], c['date']) AS date_raw,
    if(layout IN ('unified', 'workout'), c['time'], NULL) AS time_raw,
    c[CASE layout
        WHEN 'unified' THEN 'field1' WHEN 'sleep' THEN 'sleep_minutes'
        WHEN 'caffeine' THEN 'caffeine_mg' WHEN 'workout' THEN 'workout_type'
        WHEN 'nutrition' THEN 'calories'
    END] AS field1,
    c[CASE layout
        WHEN 'unified' THEN 'field2' WHEN 'caffeine' THEN 'source'
        WHEN 'workout' THEN 'duration_minutes' WHEN 'nutrition' THEN 'protein_g'
    END] AS field2,
    c[CASE layout WHEN 'unified' THEN 'field3' WHEN 'workout' THEN 'rpe' END] AS field3,
    c['notes'] AS notes
FROM routed JOIN csv_rows USING (file_id) JOIN by_name USING (file_id, record_no)
WHERE record_no > 0 AND layout NOT IN ('ignored', 'unreadable', 'unsupported')
