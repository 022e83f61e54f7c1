-- uses: stored_silver
SELECT DISTINCT person_id, day FROM stored_silver
