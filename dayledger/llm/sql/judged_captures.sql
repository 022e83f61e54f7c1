-- Each capture, with the most specific list entry whose latest change by then was an addition.
WITH changes AS (
    SELECT *, array_to_string(list_prepend(host, segments), '/') AS rule
    FROM (
        SELECT trim(lower(regexp_extract(pattern, '^(?:[A-Za-z]+://)?([^:/?#]*)', 1)), '.*') AS host,
               regexp_extract_all(regexp_extract(pattern, '^(?:[A-Za-z]+://)?[^/?#]*([^?#]*)', 1), '[^/]+')
                   AS segments,
               list_name, verdict, effective_on AS day, bool_and(action = 'add') AS listed
        FROM list_entries
        GROUP BY ALL
    )
    WHERE host <> ''
), intervals AS (
    SELECT host, segments, rule, list_name, verdict, min(day) AS valid_from, valid_to
    FROM (
        SELECT *, min(day) FILTER (WHERE NOT listed) OVER (
            PARTITION BY rule, list_name, verdict ORDER BY day DESC) AS valid_to
        FROM changes
    )
    WHERE listed
    GROUP BY ALL
), fetches AS (
    SELECT DISTINCT page_id, url, fetched_at,
           trim(lower(regexp_extract(url, '^(?:[A-Za-z]+://)?([^:/?#]*)', 1)), '.') AS host,
           regexp_extract_all(regexp_extract(url, '^(?:[A-Za-z]+://)?[^/?#]*([^?#]*)', 1), '[^/]+')
               AS segments
    FROM captures
)
SELECT page_id, url, fetched_at, verdict IS NOT DISTINCT FROM 'block' AS blocked,
       count(rule) OVER (PARTITION BY page_id, url, fetched_at) AS n_active,
       rule, list_name, valid_from, valid_to
FROM fetches
LEFT JOIN intervals
    ON ends_with('.' || fetches.host, '.' || intervals.host)
    AND fetches.segments[1:len(intervals.segments)] = intervals.segments
    AND valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)
QUALIFY 1 = row_number() OVER (
    PARTITION BY page_id, url, fetched_at
    ORDER BY length(intervals.host) DESC, len(intervals.segments) DESC, verdict DESC,
             valid_from DESC, list_name DESC)
