-- uses: gold=gold_daily_features
SELECT day, count(*) AS people, avg(sleep_minutes) AS avg_sleep_minutes,
    median(sleep_minutes) AS median_sleep_minutes, avg(caffeine_mg_total) AS avg_caffeine_mg,
    avg(workout_minutes) AS avg_workout_minutes,
    count(*) FILTER (low_sleep_flag) AS low_sleep_people,
    count(*) FILTER (late_caffeine_flag) AS late_caffeine_people,
    count(*) FILTER (high_caffeine_flag) AS high_caffeine_people
FROM gold
GROUP BY ALL
