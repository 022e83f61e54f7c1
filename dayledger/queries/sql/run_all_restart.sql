-- uses: records=domain_records, screened, bronze=first_arrivals, events=typed, features
SELECT * FROM features
