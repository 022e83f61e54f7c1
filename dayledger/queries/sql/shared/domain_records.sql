-- The four domain logs in canonical cells as delivered.
-- uses: caffeine_records
SELECT * RENAME (line_no AS record_no), type AS layout, false AS too_long
FROM (
    SELECT * RENAME (sleep_minutes AS field1), 'sleep' AS type FROM sleep_log
    UNION ALL BY NAME
    SELECT * RENAME (workout_type AS field1, duration_minutes AS field2, rpe AS field3),
        'workout' AS type
    FROM workout_log
    UNION ALL BY NAME
    SELECT * RENAME (calories AS field1, protein_g AS field2), 'nutrition' AS type
    FROM nutrition_log
)
UNION ALL BY NAME
SELECT * FROM caffeine_records
