-- uses: plausible
SELECT person_id, days, if(can_fit, intercept, NULL) AS baseline_minutes,
    if(can_fit, slope * 100, NULL) AS minutes_per_100_mg
FROM (
    SELECT person_id, count(*) AS days,
        days >= 7 AND count(DISTINCT caffeine_after_2pm_mg) > 1 AS can_fit,
        regr_intercept(sleep_minutes, caffeine_after_2pm_mg) AS intercept,
        regr_slope(sleep_minutes, caffeine_after_2pm_mg) AS slope
    FROM plausible
    WHERE sleep_minutes IS NOT NULL
    GROUP BY person_id
)
