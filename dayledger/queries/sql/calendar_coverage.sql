-- uses: stored_silver
WITH logged AS (
    SELECT person_id, day, count(DISTINCT type)::INT AS domains, avg(time_in_bed_minutes) AS sleep
    FROM stored_silver
    GROUP BY ALL
),
calendar AS (
    SELECT person_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM logged
    GROUP BY person_id
)
SELECT c.person_id, c.day, coalesce(l.domains, 0) AS domains_logged, l.sleep AS sleep_minutes,
    n.sleep AS last_sleep_minutes, (c.day - n.day)::INT AS days_since_sleep
FROM calendar c
LEFT JOIN logged l ON l.person_id = c.person_id AND l.day = c.day
ASOF LEFT JOIN (FROM logged WHERE sleep IS NOT NULL) n
    ON n.person_id = c.person_id AND c.day >= n.day
