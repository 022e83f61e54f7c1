-- uses: bronze=stored_bronze, upserted
SELECT type AS domain, person_id, event_id, day,
    if(type IN ('caffeine', 'workout'), ts, NULL) AS ts,
    CASE type
        WHEN 'sleep' THEN time_in_bed_minutes WHEN 'caffeine' THEN mg
        WHEN 'workout' THEN duration_minutes ELSE calories
    END AS amount
FROM upserted
