-- uses: gold=gold_daily_features
SELECT late_caffeine_flag, avg(sleep_minutes) AS avg_sleep_minutes, count(*) AS days
FROM gold
GROUP BY ALL
