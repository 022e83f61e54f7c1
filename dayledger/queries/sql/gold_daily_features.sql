-- uses: events=stored_silver, features
SELECT * FROM features
