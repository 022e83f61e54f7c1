WITH days AS (
    SELECT person_id, day, avg(calories) AS calories, avg(protein_g) AS protein_g
    FROM silver_nutrition
    GROUP BY ALL
)
SELECT person_id, trained IS NOT NULL AS trained, count(*) AS days,
    avg(calories) AS avg_calories, avg(protein_g) AS avg_protein_g
FROM days
LEFT JOIN (SELECT DISTINCT person_id, day, true AS trained FROM silver_workout)
    USING (person_id, day)
GROUP BY ALL
