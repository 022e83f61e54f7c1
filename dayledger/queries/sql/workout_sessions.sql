WITH spans AS (
    SELECT person_id, event_id, ts, duration_minutes, epoch_us(ts) AS begins,
        begins + (duration_minutes * 6e7)::BIGINT AS ends
    FROM silver_workout
    WHERE ts IS NOT NULL AND duration_minutes > 0 AND duration_minutes <= 600
),
marked AS (
    SELECT *, begins < max(ends) OVER (
        PARTITION BY person_id ORDER BY ts, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS joins
    FROM spans
),
assigned AS (
    SELECT *, max(ts) FILTER (joins IS NOT TRUE)
        OVER (PARTITION BY person_id ORDER BY ts) AS session_start
    FROM marked
)
SELECT person_id, session_start, count(*) AS workouts, sum(duration_minutes) AS logged_minutes,
    (max(ends) - min(begins)) / 6e7 AS elapsed_minutes
FROM assigned
GROUP BY ALL
