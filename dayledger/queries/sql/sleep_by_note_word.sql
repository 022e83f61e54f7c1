SELECT word, count(*) AS entries, count(DISTINCT person_id) AS people,
    avg(time_in_bed_minutes) AS avg_minutes,
    count(*) FILTER (time_in_bed_minutes < 360) / count(*) AS low_share
FROM (
    SELECT DISTINCT person_id, event_id, time_in_bed_minutes,
        unnest(regexp_extract_all(lower(notes), '\pL+')) AS word
    FROM silver_sleep
    WHERE time_in_bed_minutes IS NOT NULL
)
GROUP BY ALL
