-- uses: records=unified_records, screened
WITH classed AS (
    SELECT person_id, file_id,
        CASE
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN EXISTS (
                FROM raw_events r WHERE r.person_id = s.person_id AND r.event_id = s.event_id
            ) THEN 'already_stored'
            WHEN row_number() OVER (
                PARTITION BY person_id, event_id, reason
                ORDER BY received_at, source_file, file_id, record_no
            ) = 1 THEN 'inserted'
            ELSE 'repeated'
        END AS outcome
    FROM screened s
)
SELECT person_id, file_id, count(*) AS rows_read,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'already_stored') AS already_stored,
    count(*) FILTER (outcome = 'repeated') AS repeated,
    count(*) FILTER (outcome = 'inserted') AS inserted
FROM classed
GROUP BY ALL
