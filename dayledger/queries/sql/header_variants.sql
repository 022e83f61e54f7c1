-- uses: csv_rows, routed
SELECT layout, array_to_string(names, '|') AS header_shape, count(*) AS files,
    count(DISTINCT person_id) AS people,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM routed
WHERE layout NOT IN ('ignored', 'unreadable')
GROUP BY ALL
