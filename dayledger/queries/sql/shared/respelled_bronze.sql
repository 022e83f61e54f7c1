-- New events, and stored ones with their free-form dates and times in the fixed spellings.
-- uses: free_form_readings, records=respelled_records, unseen, stored_bronze
SELECT old.* REPLACE (
    coalesce(d.day::VARCHAR, date_raw) AS date_raw,
    coalesce(strftime(DATE '2000-01-01' + to_minutes(
        if(regexp_full_match(time_raw, '[\t-\r\x85\pZ]*'), d.minute, t.minute_alone)
    ), '%I:%M %p'), '') AS time_raw)
FROM stored_bronze old
JOIN free_form_readings d ON d.text = date_raw
JOIN free_form_readings t ON t.text = time_raw
UNION ALL BY NAME SELECT * FROM unseen
