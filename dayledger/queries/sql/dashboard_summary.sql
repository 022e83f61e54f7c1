-- uses: gold=gold_daily_features
SELECT person_id, count(*) AS days, avg(sleep_minutes) / 60 AS avg_sleep_hours,
    avg(caffeine_mg_total) AS avg_caffeine_mg, sum(workouts)::BIGINT AS total_workouts
FROM gold
GROUP BY ALL
