SELECT source_file, reason, count(*) AS logged_rows,
    count(DISTINCT (person_id, type, date_raw, time_raw, field1, field2, field3, notes))
        AS distinct_rows,
    count(DISTINCT person_id) AS people,
    count(*) FILTER (list_count([type, date_raw, time_raw, field1, field2, field3, notes]) = 0)
        AS whole_file_rows,
    count(*) FILTER (regexp_full_match(type, '[\t-\r\x85\pZ]*')) AS blank_type_rows,
    count(*) FILTER (regexp_full_match(date_raw, '[\t-\r\x85\pZ]*')) AS blank_date_rows
FROM dead_rows
GROUP BY ALL
