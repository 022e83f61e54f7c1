-- uses: bronze=stored_bronze, typed
WITH retimed AS (
    SELECT *,
        if(regexp_full_match(time_text, '([01]?\d|2[0-3]):[0-5]\d'),
            day + try_cast(time_text || ':00' AS TIME), ts) AS new_ts
    FROM typed
    WHERE type = 'caffeine'
)
SELECT person_id, day, count(new_ts) - count(ts) AS recovered_events,
    coalesce(sum(mg) FILTER (hour(ts) >= 14), 0) AS old_after_2pm_mg,
    coalesce(sum(mg) FILTER (hour(new_ts) >= 14), 0) AS new_after_2pm_mg,
    max(hour(ts) + minute(ts) / 60) AS old_last_hour,
    max(hour(new_ts) + minute(new_ts) / 60) AS new_last_hour,
    new_after_2pm_mg > 0 AND old_after_2pm_mg <= 0 AS became_late
FROM retimed
GROUP BY person_id, day
HAVING recovered_events > 0
