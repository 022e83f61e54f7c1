WITH nights AS (
    SELECT person_id, day, avg(time_in_bed_minutes) AS sleep_minutes
    FROM silver_sleep
    WHERE time_in_bed_minutes IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    list_reduce(
        list(sleep_minutes) OVER (PARTITION BY person_id ORDER BY day),
        lambda debt, slept: greatest(0, debt + 360 - slept),
        0::DOUBLE
    ) AS debt_minutes
FROM nights
