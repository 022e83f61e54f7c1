WITH RECURSIVE uploads AS (
    SELECT DISTINCT person_id, content
    FROM export_files
    WHERE len(string_split(content, chr(10))) > 5
),
links AS (
    SELECT DISTINCT a.person_id AS a, b.person_id AS b FROM uploads a JOIN uploads b USING (content)
),
reach (person_id, other) AS (
    SELECT person_id, person_id FROM export_files
    UNION
    SELECT person_id, b FROM reach JOIN links ON a = other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT person_id, min(other) AS group_id FROM reach GROUP BY ALL)
