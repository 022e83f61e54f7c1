-- The rows of the four Silver tables after the upsert. Reads bronze.
-- uses: typed, stored_silver
SELECT * FROM stored_silver ANTI JOIN typed USING (type, person_id, event_id)
UNION ALL BY NAME SELECT * FROM typed
