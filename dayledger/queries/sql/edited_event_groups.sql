-- uses: bronze=stored_bronze, typed
SELECT person_id,
    first(event_id ORDER BY received_at, event_id) AS first_event_id,
    last(event_id ORDER BY received_at, event_id) AS last_event_id,
    type, day, ts, count(*) AS versions,
    count(DISTINCT date_raw) AS date_spellings, count(DISTINCT notes) AS note_versions
FROM typed
GROUP BY person_id, type, day, ts, field1, field2, field3
HAVING versions > 1
