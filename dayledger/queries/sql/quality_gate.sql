-- uses: gold=gold_daily_features
WITH checks (check_no, check_name, violations) AS (
    SELECT 1, 'gold_exists', 0
    UNION ALL SELECT 2, 'unique_day', count(*)
    FROM (SELECT 1 FROM gold GROUP BY person_id, day HAVING count(*) > 1)
    UNION ALL SELECT 3, 'unique_event_id', count(*)
    FROM (SELECT 1 FROM raw_events GROUP BY person_id, event_id HAVING count(*) > 1)
    UNION ALL SELECT 4, 'sleep_range', count(*)
    FROM gold WHERE sleep_minutes NOT BETWEEN 120 AND 900
    UNION ALL SELECT 5, 'caffeine_range', count(*)
    FROM gold WHERE caffeine_mg_total NOT BETWEEN 0 AND 1200
    UNION ALL SELECT 6, 'workout_range', count(*)
    FROM gold WHERE workout_minutes NOT BETWEEN 0 AND 600
)
SELECT *, violations = 0 AS passed,
    (check_no = min(check_no) FILTER (violations > 0) OVER ()) IS TRUE AS first_failure
FROM checks
