SELECT lower(regexp_replace(workout_type, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS kind,
    date_trunc('month', day)::DATE AS month_start, count(*) AS workouts,
    count(DISTINCT person_id) AS people, coalesce(sum(duration_minutes), 0) AS total_minutes,
    median(duration_minutes) AS median_minutes, avg(rpe) AS avg_rpe,
    coalesce(sum(duration_minutes * rpe), 0) AS training_load
FROM silver_workout
GROUP BY ALL
