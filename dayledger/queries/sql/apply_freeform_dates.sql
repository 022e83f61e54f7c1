-- uses: bronze=respelled_bronze, events=upserted, features
SELECT * FROM features
