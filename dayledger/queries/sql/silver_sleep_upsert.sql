-- uses: bronze=stored_bronze, upserted
SELECT person_id, event_id, day, time_in_bed_minutes, notes FROM upserted WHERE type = 'sleep'
