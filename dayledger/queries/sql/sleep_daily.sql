SELECT person_id, day, count(*) AS sleep_entries, avg(time_in_bed_minutes) AS sleep_minutes
FROM silver_sleep
GROUP BY ALL
