-- uses: gold=gold_daily_features
SELECT person_id, day, count(*) OVER week AS days_7d, count(*) OVER four_weeks AS days_28d,
    avg(sleep_minutes) OVER week AS sleep_7d,
    avg(sleep_minutes) OVER four_weeks AS sleep_28d,
    avg(caffeine_mg_total) OVER week AS caffeine_7d,
    avg(caffeine_mg_total) OVER four_weeks AS caffeine_28d,
    sum(workout_minutes) OVER week AS workout_7d,
    sum(workout_minutes) OVER four_weeks AS workout_28d
FROM gold
WINDOW week AS (PARTITION BY person_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING),
    four_weeks AS (PARTITION BY person_id ORDER BY day RANGE INTERVAL 27 DAYS PRECEDING)
