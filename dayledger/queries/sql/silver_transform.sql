-- uses: bronze=stored_bronze, typed, stored_silver
WITH matched AS (
    SELECT type, t.day IS NOT NULL AS delivered, s.day IS NOT NULL AS was_stored
    FROM typed t FULL JOIN stored_silver s USING (type, person_id, event_id)
)
SELECT 'silver_' || type AS table_name,
    count(*) FILTER (delivered AND NOT was_stored) AS inserted,
    count(*) FILTER (delivered AND was_stored) AS overwritten,
    count(*) FILTER (NOT delivered) AS kept,
    count(delivered) AS row_count
FROM (SELECT unnest(['sleep', 'caffeine', 'workout', 'nutrition']) AS type)
LEFT JOIN matched USING (type)
GROUP BY ALL
