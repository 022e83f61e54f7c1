-- uses: gold=gold_daily_features
SELECT person_id, day, sleep_minutes / 60 AS sleep_hours, caffeine_mg_total, caffeine_after_2pm_mg,
    workout_minutes, low_sleep_flag, late_caffeine_flag, high_caffeine_flag
FROM gold
