SELECT person_id, day, count(*) AS nutrition_entries, avg(calories) AS calories,
    avg(protein_g) AS protein_g
FROM silver_nutrition
GROUP BY ALL
