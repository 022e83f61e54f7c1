SELECT person_id, day, count(*) AS caffeine_entries, coalesce(sum(mg), 0) AS caffeine_mg_total,
    coalesce(sum(mg) FILTER (hour(ts) >= 14), 0) AS caffeine_after_2pm_mg,
    max(hour(ts) + minute(ts) / 60) AS last_caffeine_hour
FROM silver_caffeine
GROUP BY ALL
