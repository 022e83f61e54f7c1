-- uses: bronze=stored_bronze, events=typed, features
WITH known AS (
    SELECT person_id, day, count(*) AS n, avg(time_in_bed_minutes) AS sleep, sum(mg) AS total,
        sum(mg) FILTER (hour(ts) >= 14) AS late
    FROM events
    WHERE received_at::DATE <= day + 1
    GROUP BY ALL
)
SELECT person_id, day,
    sleep_entries + caffeine_entries + workouts + nutrition_entries AS event_count,
    coalesce(n, 0) AS known_events,
    sleep AS sleep_minutes,
    coalesce(total, 0) AS caffeine_mg_total,
    coalesce(late, 0) AS caffeine_after_2pm_mg,
    (sleep < 360) IS TRUE AS low_sleep_flag,
    (late > 0) IS TRUE AS late_caffeine_flag,
    (total > 300) IS TRUE AS high_caffeine_flag,
    f.low_sleep_flag <> ((sleep < 360) IS TRUE)
        OR f.late_caffeine_flag <> ((late > 0) IS TRUE)
        OR f.high_caffeine_flag <> ((total > 300) IS TRUE) AS flags_restated
FROM features f LEFT JOIN known USING (person_id, day)
