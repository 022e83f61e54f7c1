-- uses: gold=gold_daily_features
SELECT coalesce(floor(g.last_caffeine_hour), -1)::INT AS last_hour, count(*) AS days,
    count(g.sleep_minutes) AS same_day_count, avg(g.sleep_minutes) AS same_day_sleep,
    count(n.sleep_minutes) AS next_day_count, avg(n.sleep_minutes) AS next_day_sleep
FROM gold g LEFT JOIN gold n ON n.person_id = g.person_id AND n.day = g.day + 1
GROUP BY ALL
