-- uses: gold=gold_daily_features
SELECT *, sleep_minutes / 60 AS sleep_hours FROM gold
