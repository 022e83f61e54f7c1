-- uses: records=domain_records, unseen
SELECT * FROM unseen
