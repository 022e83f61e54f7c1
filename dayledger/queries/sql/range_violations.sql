WITH entries (person_id, day, event_id, check_name, amount, low, high) AS (
    SELECT person_id, day, event_id, 'sleep_range', time_in_bed_minutes, 120, 900 FROM silver_sleep
    UNION ALL SELECT person_id, day, event_id, 'caffeine_range', mg, 0, 1200 FROM silver_caffeine
    UNION ALL
    SELECT person_id, day, event_id, 'workout_range', duration_minutes, 0, 600 FROM silver_workout
)
SELECT person_id, day, check_name,
    if(check_name = 'sleep_range', avg(amount), sum(amount)) AS daily_value,
    if(daily_value < low, 'below', 'above') AS side,
    count(*) AS entries,
    if(daily_value < low,
        first(event_id ORDER BY amount NULLS LAST, event_id),
        first(event_id ORDER BY amount DESC NULLS LAST, event_id)) AS suspect_event_id
FROM entries
GROUP BY person_id, day, check_name, low, high
HAVING daily_value NOT BETWEEN low AND high
