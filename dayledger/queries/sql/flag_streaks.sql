-- uses: gold=gold_daily_features
WITH kinds AS (
    SELECT person_id, day, 'logged' AS kind FROM gold
    UNION ALL SELECT person_id, day, 'low_sleep' FROM gold WHERE low_sleep_flag
    UNION ALL SELECT person_id, day, 'late_caffeine' FROM gold WHERE late_caffeine_flag
    UNION ALL SELECT person_id, day, 'high_caffeine' FROM gold WHERE high_caffeine_flag
),
firsts AS (FROM kinds EXCEPT SELECT person_id, day + 1, kind FROM kinds),
lasts AS (FROM kinds EXCEPT SELECT person_id, day - 1, kind FROM kinds)
SELECT f.person_id, f.kind, f.day AS start_day, l.day AS end_day, l.day - f.day + 1 AS days
FROM firsts f ASOF JOIN lasts l ON l.person_id = f.person_id AND l.kind = f.kind AND f.day <= l.day
