-- uses: bronze=stored_bronze, typed
WITH weeks AS (
    SELECT type, date_trunc('week', received_at)::DATE AS week_start, count(*) AS n,
        list_sort(list((received_at::DATE - day)::INT)) AS delays
    FROM typed
    GROUP BY ALL
)
SELECT type, week_start, n AS event_count,
    len([d FOR d IN delays IF d < 0]) AS future_dated,
    len([d FOR d IN delays IF d > 7]) AS over_a_week,
    delays[(n + 1) // 2] AS median_delay,
    delays[(95 * n + 99) // 100] AS p95_delay,
    delays[n] AS max_delay
FROM weeks
