-- Each event once after some deliveries have been loaded. Reads records.
-- uses: unseen, stored_bronze
SELECT * FROM stored_bronze UNION ALL BY NAME SELECT * FROM unseen
