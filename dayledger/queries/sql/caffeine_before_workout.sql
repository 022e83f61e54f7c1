SELECT w.person_id, w.event_id, w.ts, max(c.ts) AS last_caffeine_ts,
    count(*) FILTER (c.ts >= w.ts - INTERVAL 3 HOURS) AS entries_3h,
    coalesce(sum(c.mg) FILTER (c.ts >= w.ts - INTERVAL 3 HOURS), 0) AS mg_3h
FROM silver_workout w LEFT JOIN silver_caffeine c ON c.person_id = w.person_id AND c.ts <= w.ts
GROUP BY ALL
