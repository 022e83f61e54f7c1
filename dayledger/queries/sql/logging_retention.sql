-- uses: gold=gold_daily_features
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT person_id, date_trunc('month', min(day))::DATE AS cohort_month FROM gold GROUP BY 1
    )
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_later,
    count(DISTINCT person_id) AS active_people, count(*) AS person_days, cohort_size,
    active_people / cohort_size AS retention
FROM gold JOIN cohorts USING (person_id)
GROUP BY cohort_month, months_later, cohort_size
