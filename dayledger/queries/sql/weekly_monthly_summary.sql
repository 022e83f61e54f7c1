-- uses: gold=gold_daily_features
SELECT person_id, grain, date_trunc(grain, day)::DATE AS period_start, count(*) AS days,
    avg(sleep_minutes) AS avg_sleep_minutes, avg(calories) AS avg_calories,
    avg(protein_g) AS avg_protein_g, avg(caffeine_mg_total) AS avg_caffeine_mg,
    sum(workout_minutes) AS workout_minutes, sum(workouts)::BIGINT AS workouts,
    count(*) FILTER (low_sleep_flag) AS low_sleep_days,
    count(*) FILTER (late_caffeine_flag) AS late_caffeine_days,
    count(*) FILTER (high_caffeine_flag) AS high_caffeine_days
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM gold)
GROUP BY ALL
