-- uses: bronze=stored_bronze, events=upserted, features
SELECT * FROM features
