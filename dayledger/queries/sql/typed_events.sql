-- uses: bronze=stored_bronze, staged
SELECT person_id, event_id, source_file, type, day, ts FROM staged
