-- The day that each readable text stands for. Reads texts (date_text).
WITH parts AS (
    SELECT DISTINCT date_text,
        regexp_replace(date_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare,
        if(bare LIKE '%/%',
            regexp_extract(bare, '^(\d\d?)/(\d\d?)/(\d\d|\d{4})$', ['m', 'd', 'y']),
            regexp_extract(bare, '^(\d{4})-(\d\d?)-(\d\d?)$', ['y', 'm', 'd'])) AS p
    FROM texts
),
numbers AS (
    SELECT date_text, p.m::INT AS m, p.d::INT AS d,
        p.y::INT + CASE WHEN len(p.y) = 4 THEN 0 WHEN p.y >= '69' THEN 1900 ELSE 2000 END AS y
    FROM parts
    WHERE p.y NOT IN ('', '0000')
)
SELECT date_text, try(make_date(y, m, d)) AS day FROM numbers
