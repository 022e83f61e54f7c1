-- uses: stored_silver, layer_names
WITH dormant AS (
    SELECT person_id, true AS erased
    FROM stored_silver ANTI JOIN raw_events USING (person_id)
    GROUP BY person_id
    HAVING max(day) < DATE '2025-01-01'
),
owners (table_name, person_id) AS (
    SELECT 'raw_events', person_id FROM raw_events
    UNION ALL SELECT 'dead_rows', person_id FROM dead_rows
    UNION ALL SELECT 'silver_' || type, person_id FROM stored_silver
    UNION ALL SELECT 'daily_features', person_id FROM stored_silver GROUP BY person_id, day
)
SELECT table_name, count(erased) AS rows_erased,
    count(DISTINCT person_id) FILTER (erased) AS people_erased,
    count(person_id) - rows_erased AS rows_kept,
    count(DISTINCT person_id) - people_erased AS people_kept
FROM layer_names LEFT JOIN owners USING (table_name) LEFT JOIN dormant USING (person_id)
GROUP BY table_name
