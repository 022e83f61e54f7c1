WITH doses AS (SELECT person_id, ts, ts::DATE AS day, mg FROM silver_caffeine WHERE mg > 0),
days AS (SELECT person_id, day, sum(mg) AS intake_mg FROM doses GROUP BY ALL)
SELECT d.person_id, d.day, d.intake_mg,
    sum(c.mg * pow(0.5, (epoch_us((d.day + 1)::TIMESTAMP) - epoch_us(c.ts)) / 3.6e9 / 5))
        AS residual_mg
FROM days d JOIN doses c ON c.person_id = d.person_id AND c.day <= d.day
GROUP BY ALL
