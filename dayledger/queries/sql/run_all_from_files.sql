-- uses: csv_rows, routed, records=csv_records, screened, bronze=first_arrivals
-- uses: events=typed, features
SELECT * FROM features
