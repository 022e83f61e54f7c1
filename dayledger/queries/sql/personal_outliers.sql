WITH daily (person_id, day, metric, daily_value) AS (
    SELECT person_id, day, 'sleep_minutes', avg(time_in_bed_minutes) FROM silver_sleep GROUP BY ALL
    UNION ALL SELECT person_id, day, 'caffeine_mg_total', sum(mg) FROM silver_caffeine GROUP BY ALL
    UNION ALL SELECT person_id, day, 'calories', avg(calories) FROM silver_nutrition GROUP BY ALL
),
usual AS (
    SELECT person_id, metric, median(daily_value) AS median_value, mad(daily_value) AS mad
    FROM daily
    GROUP BY ALL
    HAVING count(daily_value) >= 7
)
SELECT person_id, day, metric, daily_value, median_value, mad,
    0.6745 * (daily_value - median_value) / mad AS score
FROM daily JOIN usual USING (person_id, metric)
WHERE mad > 0 AND abs(score) > 3.5
