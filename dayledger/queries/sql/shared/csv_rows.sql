-- The cells of every record of every export; record 0 is the header.
-- A line break or a comma separates only where an even number of quotes precedes it.
WITH lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n, len(parts) AS last_n
    FROM (
        SELECT file_id, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS parts
        FROM export_files
        WHERE source_file LIKE '%.csv' AND source_file NOT LIKE '%/%'
    )
),
line_parity AS (
    SELECT *, len(string_split(line, '"')) - 1 AS quotes,
        (sum(quotes) OVER (PARTITION BY file_id ORDER BY n) - quotes) % 2 = 0 AS is_start
    FROM lines
),
record_texts AS (
    SELECT file_id, start_n,
        regexp_replace(string_agg(line || if(n < last_n, chr(10), ''), '' ORDER BY n), '\r?\n$', '')
            AS text
    FROM (
        SELECT *, max(n) FILTER (is_start) OVER (PARTITION BY file_id ORDER BY n) AS start_n
        FROM line_parity
    )
    GROUP BY file_id, start_n
),
pieces AS (
    SELECT file_id, record_no, unnest(parts) AS piece, generate_subscripts(parts, 1) AS n
    FROM (
        SELECT file_id, string_split(text, ',') AS parts,
            row_number() OVER (PARTITION BY file_id ORDER BY start_n) - 1 AS record_no
        FROM record_texts
        WHERE text <> ''
    )
),
piece_parity AS (
    SELECT *, len(string_split(piece, '"')) - 1 AS quotes,
        (sum(quotes) OVER (PARTITION BY file_id, record_no ORDER BY n) - quotes) % 2 = 0 AS is_start
    FROM pieces
),
cell_texts AS (
    SELECT file_id, record_no, start_n, string_agg(piece, ',' ORDER BY n) AS text
    FROM (
        SELECT *,
            max(n) FILTER (is_start) OVER (PARTITION BY file_id, record_no ORDER BY n) AS start_n
        FROM piece_parity
    )
    GROUP BY ALL
)
SELECT file_id, record_no,
    list(if(text LIKE '"%', replace(text[2:-2], '""', '"'), text) ORDER BY start_n) AS cells,
    bool_and(regexp_full_match(text, '[^"]*|"([^"]|"")*"')) AS well_quoted
FROM cell_texts
GROUP BY ALL
