-- The days that pass the ranges of the quality gate.
-- uses: gold=gold_daily_features
SELECT * FROM gold
WHERE (sleep_minutes IS NULL OR sleep_minutes BETWEEN 120 AND 900)
    AND caffeine_mg_total BETWEEN 0 AND 1200
    AND workout_minutes BETWEEN 0 AND 600
