-- uses: gold=gold_daily_features, repeats=bronze_duplicate_repair, outside=range_violations
WITH people AS (
    SELECT person_id, count(*) FILTER (layer = 'bronze') AS raw_event_rows,
        count(*) FILTER (layer = 'quarantine') AS dead_row_count,
        count(*) FILTER (layer = 'gold') AS gold_days
    FROM (
        SELECT person_id, 'bronze' AS layer FROM raw_events
        UNION ALL SELECT person_id, 'quarantine' FROM dead_rows
        UNION ALL SELECT person_id, 'gold' FROM gold
    )
    GROUP BY ALL
),
failures AS (
    SELECT person_id, check_name, count(*) AS n
    FROM (
        SELECT person_id, check_name FROM outside
        UNION ALL SELECT person_id, 'unique_event_id' FROM repeats
    )
    GROUP BY person_id, check_name
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY list_position(
        ['unique_event_id', 'sleep_range', 'caffeine_range', 'workout_range'], check_name
    )) = 1
)
SELECT person_id, n IS NULL AS passed, check_name AS failed_check, coalesce(n, 0) AS violations,
    raw_event_rows, dead_row_count, gold_days
FROM people LEFT JOIN failures USING (person_id)
