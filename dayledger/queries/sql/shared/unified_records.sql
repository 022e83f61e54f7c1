-- The unified log in canonical cells as delivered.
SELECT * RENAME (line_no AS record_no), 'unified' AS layout, false AS too_long
FROM unified_log
