-- Records with clean cells, the reason to reject them, and their event id. Reads records.
-- uses: texts=cleaned_records, days
WITH timed AS (
    SELECT *, coalesce(try_cast(stamp.h AS INT), 0) AS h,
        day + to_minutes(coalesce(try_cast(stamp.m AS INT), 0)) + to_hours(CASE
            WHEN stamp.half = '' AND h <= 23 THEN h
            WHEN stamp.half <> '' AND h BETWEEN 1 AND 12
                THEN h % 12 + if(lower(stamp.half) = 'p', 12, 0)
        END) AS ts
    FROM texts LEFT JOIN days USING (date_text)
)
SELECT file_id, record_no, person_id, source_file, received_at, layout, as_typed,
    ts IS NOT NULL AS parsed,
    lower(c[1]) AS type,
    coalesce(strftime(ts, '%Y-%m-%d'), c[2]) AS date_raw,
    coalesce(strftime(ts, '%I:%M %p'), c[3]) AS time_raw,
    c[4] AS field1, c[5] AS field2, c[6] AS field3, c[7] AS notes,
    CASE
        WHEN too_long THEN 'Too many fields'
        WHEN '' IN (type, date_raw) THEN 'Missing type or date'
    END AS reason,
    concat_ws('|', type, date_raw, time_raw, field1, field2, field3, notes) AS event_text,
    sha256(event_text) AS event_id
FROM timed
