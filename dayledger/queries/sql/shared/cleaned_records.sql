-- Records with their cells as a clean list, and the parts of a caffeine timestamp. Reads records.
SELECT * EXCLUDE (type, date_raw, time_raw, field1, field2, field3, notes),
    [
        if(cell IS NULL OR cell IN (
            'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
            '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ), '', cell)
        FOR cell IN [type, date_raw, time_raw, field1, field2, field3, notes]
    ] AS as_typed,
    [regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR cell IN as_typed] AS c,
    regexp_extract(
        if(layout = 'caffeine', c[2], ''),
        '^([0-9/-]+)(?:[ T](\d\d?):([0-5]\d)(?::[0-5]\d(?:\.\d+)?)?'
            || '(?: ([AaPp])[Mm])?(?:Z|[+-]\d\d:\d\d)?)?$',
        ['date', 'h', 'm', 'half']
    ) AS stamp,
    stamp['date'] AS date_text
FROM records
