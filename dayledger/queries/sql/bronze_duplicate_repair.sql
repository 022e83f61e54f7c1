SELECT person_id, event_id, count(*) AS copies, min(source_file) AS source_file,
    min(received_at) AS received_at
FROM raw_events
GROUP BY ALL
HAVING copies > 1
