-- Each event once after all deliveries have been loaded.
-- uses: records=all_records, grown_bronze
SELECT * FROM grown_bronze
