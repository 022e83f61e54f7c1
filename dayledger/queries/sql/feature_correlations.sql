-- uses: plausible
WITH names AS (
    SELECT unnest([
        'sleep_minutes', 'caffeine_mg_total', 'workout_minutes', 'caffeine_after_2pm_mg',
        'last_caffeine_hour', 'avg_rpe', 'calories', 'protein_g'
    ]) AS name
),
cells AS (
    UNPIVOT plausible ON sleep_minutes, caffeine_mg_total, workout_minutes, caffeine_after_2pm_mg,
        last_caffeine_hour, avg_rpe, calories, protein_g
),
measured AS (
    SELECT a.name AS feature_a, b.name AS feature_b, count(*) AS days,
        if(count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1,
            corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b USING (person_id, day)
    GROUP BY ALL
)
SELECT feature_a, feature_b, coalesce(days, 0) AS days, correlation
FROM (SELECT a.name AS feature_a, b.name AS feature_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN measured USING (feature_a, feature_b)
