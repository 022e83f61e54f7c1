-- The files that only their name makes unsupported, under the layout they resemble.
-- uses: csv_rows, all_files=routed
SELECT * REPLACE (resembles AS layout)
FROM all_files
WHERE layout = 'unsupported' AND resembles IS NOT NULL
