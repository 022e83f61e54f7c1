-- Holds when the log arrives as one batch; otherwise an earlier batch supplies source_file.
-- uses: added=ingest_unified_log
SELECT person_id, event_id,
    concat_ws('|', type, date_raw, time_raw, field1, field2, field3, notes) AS event_text,
    source_file
FROM added
