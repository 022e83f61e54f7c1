-- uses: gold=gold_daily_features
SELECT person_id, day, caffeine_mg_total, caffeine_after_2pm_mg, sleep_minutes
FROM gold
WHERE caffeine_after_2pm_mg > 0
