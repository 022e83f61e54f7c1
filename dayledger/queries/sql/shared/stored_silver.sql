-- The rows of the four stored Silver tables.
SELECT 'sleep' AS type, * FROM silver_sleep
UNION ALL BY NAME SELECT 'caffeine' AS type, * FROM silver_caffeine
UNION ALL BY NAME SELECT 'workout' AS type, * FROM silver_workout
UNION ALL BY NAME SELECT 'nutrition' AS type, * FROM silver_nutrition
