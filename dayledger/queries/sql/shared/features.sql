-- Daily features: each domain rolled up alone, then joined to the observed days. Reads events.
WITH spine AS (SELECT DISTINCT person_id, day FROM events),
s AS (
    SELECT person_id, day, avg(time_in_bed_minutes) AS minutes, count(*) AS n
    FROM events WHERE type = 'sleep' GROUP BY ALL
),
c AS (
    SELECT person_id, day, sum(mg) AS total, sum(mg) FILTER (hour(ts) >= 14) AS late,
        max(hour(ts) + minute(ts) / 60) AS last_hour, count(*) AS n
    FROM events WHERE type = 'caffeine' GROUP BY ALL
),
w AS (
    SELECT person_id, day, sum(duration_minutes) AS minutes, avg(rpe) AS rpe, count(*) AS n
    FROM events WHERE type = 'workout' GROUP BY ALL
),
f AS (
    SELECT person_id, day, avg(calories) AS calories, avg(protein_g) AS protein_g, count(*) AS n
    FROM events WHERE type = 'nutrition' GROUP BY ALL
)
SELECT person_id, day,
    s.minutes AS sleep_minutes, coalesce(s.n, 0) AS sleep_entries,
    coalesce(c.total, 0) AS caffeine_mg_total, coalesce(c.n, 0) AS caffeine_entries,
    coalesce(c.late, 0) AS caffeine_after_2pm_mg, c.last_hour AS last_caffeine_hour,
    coalesce(w.minutes, 0) AS workout_minutes, coalesce(w.n, 0) AS workouts, w.rpe AS avg_rpe,
    f.calories, f.protein_g, coalesce(f.n, 0) AS nutrition_entries,
    (s.minutes < 360) IS TRUE AS low_sleep_flag,
    (c.late > 0) IS TRUE AS late_caffeine_flag,
    (c.total > 300) IS TRUE AS high_caffeine_flag
FROM spine
LEFT JOIN s USING (person_id, day)
LEFT JOIN c USING (person_id, day)
LEFT JOIN w USING (person_id, day)
LEFT JOIN f USING (person_id, day)
