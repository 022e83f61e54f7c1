-- uses: gold=gold_daily_features
SELECT 'raw_events' AS table_name, count(*) AS row_count FROM raw_events
UNION ALL SELECT 'dead_rows', count(*) FROM dead_rows
UNION ALL SELECT 'silver_sleep', count(*) FROM silver_sleep
UNION ALL SELECT 'silver_caffeine', count(*) FROM silver_caffeine
UNION ALL SELECT 'silver_workout', count(*) FROM silver_workout
UNION ALL SELECT 'silver_nutrition', count(*) FROM silver_nutrition
UNION ALL SELECT 'daily_features', count(*) FROM gold
