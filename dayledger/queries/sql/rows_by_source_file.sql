SELECT person_id, source_file, count(DISTINCT event_id) AS row_count FROM raw_events GROUP BY ALL
