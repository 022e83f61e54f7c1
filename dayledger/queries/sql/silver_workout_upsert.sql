-- uses: bronze=stored_bronze, upserted
SELECT person_id, event_id, day, ts, workout_type, duration_minutes, rpe, notes
FROM upserted
WHERE type = 'workout'
