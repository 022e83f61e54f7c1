WITH drinks AS (
    SELECT person_id,
        lower(regexp_replace(source, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS drink,
        count(*) AS entries, sum(mg) AS mg_total,
        coalesce(sum(mg) FILTER (hour(ts) >= 14), 0) AS late_mg
    FROM silver_caffeine
    WHERE mg > 0
    GROUP BY ALL
)
SELECT person_id,
    (row_number() OVER (PARTITION BY person_id ORDER BY mg_total DESC, drink))::INT AS drink_rank,
    drink, entries, mg_total, late_mg,
    mg_total / sum(mg_total) OVER (PARTITION BY person_id) AS share
FROM drinks
QUALIFY drink_rank <= 3
