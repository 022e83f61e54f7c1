-- uses: regular=ingest_csv_files, routed=renamed, csv_rows, records=csv_records, unseen
SELECT * FROM unseen ANTI JOIN regular USING (person_id, event_id)
