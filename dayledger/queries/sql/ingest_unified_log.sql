-- uses: records=unified_records, unseen
SELECT * FROM unseen
