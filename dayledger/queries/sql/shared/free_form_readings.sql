-- Every delivered timestamp and stored date or time text, read as a free-form timestamp (day and
-- minute) and as a free-form time (minute_alone). Dates are tried against a list of formats.
WITH spelled AS (
    SELECT text, trim(regexp_replace(lower(text), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS tidy,
        regexp_extract(tidy,
            '^(.*?)(?:^|t|, | at | )((\d\d?)(?::([0-5]?\d)(?::[0-5]\d(?:\.\d+)?)?'
                || '(?: ?([ap])(?:m|\.m\.))?| ?([ap])(?:m|\.m\.))(?: ?(?:z|utc|gmt|[+-]\d\d:?\d\d))?)$',
            ['date', 'time', 'h', 'm', 'half', 'bare_half']) AS p
    FROM (
        SELECT timestamp_raw AS text FROM freeform_caffeine_log
        UNION SELECT date_raw FROM raw_events
        UNION SELECT time_raw FROM raw_events
    )
),
parts AS (
    SELECT text, tidy, p.time AS time_text, try_cast(p.h AS INT) AS h, p.half || p.bare_half AS half,
        60 * CASE WHEN half = '' AND h < 24 THEN h
                  WHEN half <> '' AND h BETWEEN 1 AND 12 THEN h % 12 + if(half = 'p', 12, 0) END
            + coalesce(try_cast(p.m AS INT), 0) AS clock,
        regexp_replace(if(p.time = '', tidy, p.date),
            '^((mon|tues|wednes|thurs|fri|satur|sun)day|mon|tue|wed|thu|fri|sat|sun),? ', '') AS d,
        regexp_replace(regexp_replace(regexp_replace(d,
            '(\d)(st|nd|rd|th)([-, ])', '\1\3'), '\b(?:(sep)t|([a-z]{3}))\.?([-, ])', '\1\2\3'),
            ', |-', ' ', 'g') AS words
    FROM spelled
),
dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(d, '\d{8}') THEN try_strptime(d, '%Y%m%d')
        WHEN regexp_full_match(d, '\d{4}\D\d\d?\D\d\d?')
            THEN try_strptime(d, ['%Y-%m-%d', '%Y/%m/%d', '%Y.%m.%d'])
        WHEN regexp_full_match(d, '\d\d?\D\d\d?\D\d\d') THEN coalesce(
            try_strptime(d, ['%m-%d-%y', '%m/%d/%y', '%m.%d.%y']),
            try_strptime(d, ['%d-%m-%y', '%d/%m/%y', '%d.%m.%y']))
        WHEN regexp_full_match(d, '\d\d?\D\d\d?\D\d{4}') THEN coalesce(
            try_strptime(d, ['%m-%d-%Y', '%m/%d/%Y', '%m.%d.%Y']),
            try_strptime(d, ['%d-%m-%Y', '%d/%m/%Y', '%d.%m.%Y']))
        WHEN regexp_full_match(words, '([a-z]+ \d\d?|\d\d? [a-z]+) \d{4}')
            THEN try_strptime(words, ['%b %d %Y', '%B %d %Y', '%d %b %Y', '%d %B %Y'])
    END::DATE AS written
    FROM parts
)
SELECT text, if(year(written) > 0 AND (time_text = '' OR clock IS NOT NULL), written, NULL) AS day,
    if(day IS NULL, NULL, clock) AS minute, if(time_text = tidy, clock, NULL) AS minute_alone
FROM dated
