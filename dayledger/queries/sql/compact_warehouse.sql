-- uses: csv_rows, routed, records=csv_and_unified_records, screened, unseen
-- uses: bronze=grown_bronze, upserted, layer_names
WITH owners (table_name, person_id) AS (
    SELECT 'raw_events', person_id FROM raw_events
    UNION ALL SELECT 'raw_events', person_id FROM unseen
    UNION ALL SELECT 'dead_rows', person_id FROM dead_rows
    UNION ALL SELECT 'dead_rows', person_id FROM routed WHERE layout IN ('unreadable', 'unsupported')
    UNION ALL SELECT 'dead_rows', person_id FROM screened WHERE reason IS NOT NULL
    UNION ALL SELECT 'silver_' || type, person_id FROM upserted
    UNION ALL SELECT 'daily_features', person_id FROM upserted GROUP BY person_id, day
)
SELECT table_name, count(person_id) AS row_count, count(DISTINCT person_id) AS people,
    row_count AS rows_in_files
FROM layer_names LEFT JOIN owners USING (table_name)
GROUP BY table_name
