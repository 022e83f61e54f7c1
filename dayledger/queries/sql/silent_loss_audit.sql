-- uses: bronze=stored_bronze, staged
WITH cells AS (
    SELECT *, type IN ('sleep', 'caffeine', 'workout', 'nutrition') AS known,
        unnest(['type', 'date_raw', 'time_raw', 'field1', 'field2', 'field3']) AS cell,
        unnest([type_raw, date_raw, time_raw, field1, field2, field3]) AS raw_value
    FROM staged
)
SELECT person_id, event_id, cell, raw_value, cell IN ('type', 'date_raw') AS event_dropped,
    source_file
FROM cells
WHERE CASE
    WHEN NOT known THEN cell = 'type'
    WHEN day IS NULL THEN cell = 'date_raw'
    WHEN cell = 'time_raw' THEN type IN ('caffeine', 'workout') AND time_text <> '' AND ts IS NULL
    WHEN cell = 'field1' AND type = 'sleep' THEN fields[1] <> '' AND whole_minutes IS NULL
    WHEN cell = 'field1' THEN type <> 'workout' AND fields[1] <> '' AND numbers[1] IS NULL
    WHEN cell = 'field2'
        THEN type IN ('workout', 'nutrition') AND fields[2] <> '' AND numbers[2] IS NULL
    WHEN cell = 'field3' THEN type = 'workout' AND fields[3] <> '' AND numbers[3] IS NULL
END
