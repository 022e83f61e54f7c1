-- uses: bronze=stored_bronze, upserted
SELECT person_id, event_id, day, ts, mg, source FROM upserted WHERE type = 'caffeine'
