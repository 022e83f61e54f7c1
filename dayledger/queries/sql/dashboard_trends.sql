-- uses: gold=gold_daily_features
SELECT person_id, day, sleep_minutes, workout_minutes, caffeine_mg_total, caffeine_after_2pm_mg
FROM gold
