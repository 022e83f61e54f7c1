-- Each stored event once.
SELECT DISTINCT * FROM raw_events
