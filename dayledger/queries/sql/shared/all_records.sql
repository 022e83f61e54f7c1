-- Every delivered record, by whatever route.
-- uses: csv_rows, routed, csv_records, unified_records, domain_records
SELECT * FROM csv_records
UNION ALL BY NAME SELECT * FROM unified_records
UNION ALL BY NAME SELECT * FROM domain_records
