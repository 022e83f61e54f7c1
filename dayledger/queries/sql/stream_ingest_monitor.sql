-- uses: records=unified_records, bronze=screened, staged
WITH classed AS (
    SELECT DISTINCT file_id, record_no, reason IS NULL AS accepted, day,
        type IN ('sleep', 'caffeine', 'workout', 'nutrition') AS known,
        time_bucket(INTERVAL 6 HOURS, received_at) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start
    FROM staged
)
SELECT window_start, count(*) AS records, count(*) FILTER (NOT accepted) AS rejected,
    count(*) FILTER (accepted AND NOT known) AS unknown_type,
    count(*) FILTER (accepted AND known AND day IS NULL) AS unreadable_day
FROM classed
GROUP BY ALL
