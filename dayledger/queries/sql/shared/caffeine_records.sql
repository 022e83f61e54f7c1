-- The caffeine log in canonical cells as delivered.
SELECT * RENAME (
        line_no AS record_no, timestamp_raw AS date_raw, caffeine_mg AS field1, source AS field2
    ),
    'caffeine' AS type, '' AS time_raw, '' AS field3, 'caffeine' AS layout, false AS too_long
FROM caffeine_log
