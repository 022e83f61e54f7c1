-- The delivered events that Bronze lacks. Reads records.
-- uses: screened, first_arrivals
SELECT * FROM first_arrivals ANTI JOIN raw_events USING (person_id, event_id)
