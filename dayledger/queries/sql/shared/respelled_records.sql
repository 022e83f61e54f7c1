-- The free-form caffeine log in canonical cells, with readable timestamps in a fixed spelling.
-- Reads free_form_readings.
SELECT log.* RENAME (line_no AS record_no, caffeine_mg AS field1, source AS field2),
    coalesce(strftime(day + to_minutes(coalesce(minute, 0)), '%Y-%m-%d %H:%M'), timestamp_raw)
        AS date_raw,
    'caffeine' AS type, '' AS time_raw, '' AS field3, 'caffeine' AS layout, false AS too_long
FROM freeform_caffeine_log log LEFT JOIN free_form_readings ON text = timestamp_raw
