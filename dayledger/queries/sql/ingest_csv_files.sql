-- uses: csv_rows, routed, records=csv_records, unseen
SELECT * FROM unseen
