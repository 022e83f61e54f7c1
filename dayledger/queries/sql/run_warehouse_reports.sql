-- uses: csv_rows, routed, records=csv_records, screened, bronze=first_arrivals
-- uses: events=typed, features
WITH loaded AS (
    SELECT person_id, count(DISTINCT source_file) AS source_files, count(*) AS bronze_events
    FROM bronze GROUP BY ALL
),
summed AS (
    SELECT person_id, count(*) AS n, avg(sleep_minutes) / 60 AS avg_sleep_hours,
        avg(caffeine_mg_total) AS avg_caffeine_mg, sum(workouts) AS workouts,
        count(*) FILTER (late_caffeine_flag) AS late
    FROM features GROUP BY ALL
),
fitted AS (
    SELECT person_id, 100 * regr_slope(sleep_minutes, caffeine_after_2pm_mg) AS minutes_per_100_mg
    FROM features
    WHERE sleep_minutes BETWEEN 120 AND 900 AND caffeine_mg_total BETWEEN 0 AND 1200
        AND workout_minutes BETWEEN 0 AND 600
    GROUP BY person_id
    HAVING count(*) >= 7 AND count(DISTINCT caffeine_after_2pm_mg) > 1
)
SELECT person_id, source_files, bronze_events, coalesce(n, 0) AS days, avg_sleep_hours,
    avg_caffeine_mg, coalesce(workouts, 0)::BIGINT AS total_workouts,
    coalesce(late, 0) AS late_days, minutes_per_100_mg
FROM loaded LEFT JOIN summed USING (person_id) LEFT JOIN fitted USING (person_id)
