WITH marked AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY person_id ORDER BY received_at)
        <= INTERVAL 30 MINUTES AS joins
    FROM export_files
),
assigned AS (
    SELECT *, max(received_at) FILTER (joins IS NOT TRUE)
        OVER (PARTITION BY person_id ORDER BY received_at) AS session_start
    FROM marked
)
SELECT person_id, session_start, max(received_at) AS session_end, count(*) AS files,
    sum(strlen(coalesce(content, '')))::BIGINT AS content_bytes
FROM assigned
GROUP BY ALL
