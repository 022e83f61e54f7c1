-- Bronze rows with their type, day, ts and their fields as numbers. Reads bronze.
-- uses: texts=bronze_texts, days
SELECT *,
    lower(regexp_replace(type_raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS type,
    day + to_hours(try_cast(clock.h AS INT) % 12 + if(lower(clock.half) = 'p', 12, 0))
        + to_minutes(try_cast(clock.m AS INT)) AS ts,
    [
        if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL)
        FOR f IN fields
    ] AS numbers,
    try_cast(round_even(numbers[1], 0) AS INT) AS whole_minutes
FROM texts LEFT JOIN days USING (date_text)
