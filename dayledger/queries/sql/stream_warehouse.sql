-- uses: csv_rows, routed, records=csv_records, bronze=grown_bronze, events=upserted, features
SELECT * FROM features
