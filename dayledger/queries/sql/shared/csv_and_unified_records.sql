-- The records of the CSV exports and of the unified log. Reads csv_rows and routed.
-- uses: csv_records, unified_records
SELECT * FROM csv_records UNION ALL BY NAME SELECT * FROM unified_records
