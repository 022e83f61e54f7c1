-- The events of a known type with a readable day, with their Silver columns. Reads bronze.
-- uses: staged
SELECT *,
    if(type = 'sleep', whole_minutes, NULL) AS time_in_bed_minutes,
    if(type = 'caffeine', numbers[1], NULL) AS mg,
    field2 AS source,
    field1 AS workout_type,
    if(type = 'workout', numbers[2], NULL) AS duration_minutes,
    if(type = 'workout', numbers[3], NULL) AS rpe,
    if(type = 'nutrition', numbers[1], NULL) AS calories,
    if(type = 'nutrition', numbers[2], NULL) AS protein_g
FROM staged
WHERE type IN ('sleep', 'caffeine', 'workout', 'nutrition') AND day IS NOT NULL
