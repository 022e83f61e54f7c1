-- uses: records=unified_records, screened, bronze=first_arrivals, events=typed, features
SELECT * FROM features
