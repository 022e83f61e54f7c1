SELECT person_id, day, count(*) AS workouts, coalesce(sum(duration_minutes), 0) AS workout_minutes,
    avg(rpe) AS avg_rpe
FROM silver_workout
GROUP BY ALL
