-- uses: gold=run_all_restart
SELECT person_id, day, sleep_minutes, caffeine_after_2pm_mg, last_caffeine_hour
FROM gold
WHERE sleep_minutes < 360 AND caffeine_after_2pm_mg > 0
