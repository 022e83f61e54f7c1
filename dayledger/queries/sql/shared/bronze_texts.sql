-- Bronze rows with the parts of their time. Reads bronze.
SELECT * RENAME (type AS type_raw), date_raw AS date_text,
    regexp_replace(time_raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS time_text,
    regexp_extract(time_text, '^(0?[1-9]|1[0-2]):([0-5]?\d) +([AaPp])[Mm]$', ['h', 'm', 'half'])
        AS clock,
    [regexp_replace(f, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        FOR f IN [field1, field2, field3]] AS fields
FROM bronze
