-- uses: records=caffeine_records, screened, bronze=first_arrivals, typed
SELECT DISTINCT ON (person_id, day) *
FROM (
    SELECT person_id, day, ts AS crossed_at,
        sum(mg) OVER (PARTITION BY person_id, day ORDER BY ts) AS mg_at_crossing,
        sum(mg) OVER (PARTITION BY person_id, day) AS caffeine_mg_total
    FROM typed
    WHERE mg IS NOT NULL
)
WHERE mg_at_crossing > 300 AND caffeine_mg_total > 300
ORDER BY crossed_at
