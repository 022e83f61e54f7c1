-- uses: bronze=loaded_bronze, events=upserted, features
SELECT * FROM features
