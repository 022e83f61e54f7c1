-- uses: bronze=stored_bronze, upserted
SELECT person_id, event_id, day, calories, protein_g FROM upserted WHERE type = 'nutrition'
