-- The seven main tables.
SELECT unnest([
    'raw_events', 'dead_rows', 'silver_sleep', 'silver_caffeine', 'silver_workout',
    'silver_nutrition', 'daily_features'
]) AS table_name
