-- The words of each document that lie in a ten-word window of a benchmark item, or a shorter item.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
    )
), items AS (
    SELECT item_id, words, least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND width > 0
), windows AS (
    SELECT item_id, width, words[start:start + width - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items)
), places AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word
        FROM texts WHERE doc_id IS NOT NULL
    )
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM places JOIN windows ON ahead[1] = phrase[1] AND ahead[1:width] = phrase
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(totals.n_hit, 0) AS n_hit,
       coalesce(totals.n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
