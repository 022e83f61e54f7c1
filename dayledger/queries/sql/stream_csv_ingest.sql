-- uses: csv_rows, routed, records=csv_records, screened
SELECT person_id, files, bad_files, coalesce(rejected, 0) AS rejected_records,
    coalesce(events, 0) AS bronze_events
FROM (
    SELECT person_id, count(*) FILTER (layout <> 'ignored') AS files,
        count(*) FILTER (layout IN ('unreadable', 'unsupported')) AS bad_files
    FROM routed
    GROUP BY ALL
)
LEFT JOIN (
    SELECT person_id, count(reason) AS rejected,
        count(DISTINCT event_id) FILTER (reason IS NULL) AS events
    FROM screened
    GROUP BY ALL
) USING (person_id)
