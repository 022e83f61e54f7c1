-- Trigram stupid backoff with factor 0.4, each document against the counts of all the others.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), exploded AS (
    SELECT doc_id, place, word, lag(word) OVER in_text AS before, lag(word, 2) OVER in_text AS earlier
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS other_words,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS unigram,
           if(place < 2, 0, count(*) OVER (PARTITION BY word, before)
               - count(*) OVER (PARTITION BY word, before, doc_id)) AS bigram,
           if(place < 3, 0, count(*) OVER (PARTITION BY word, before, earlier)
               - count(*) OVER (PARTITION BY word, before, earlier, doc_id)) AS trigram
    FROM exploded
), scored AS (
    SELECT doc_id, sign(unigram) + sign(bigram) + sign(trigram) AS longest,
           pow(0.4, least(place, 3) - longest) * CASE longest
               WHEN 3 THEN trigram / lag(bigram) OVER in_text
               WHEN 2 THEN bigram / lag(unigram) OVER in_text
               ELSE greatest(unigram, 1) / greatest(other_words, 1)
           END AS score
    FROM counted
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log10_score,
       pow(10, -avg(log10(score))) AS perplexity,
       count(*) FILTER (WHERE longest = 0) AS n_unknown,
       count(*) FILTER (WHERE longest = 1) AS n_unigram,
       count(*) FILTER (WHERE longest = 2) AS n_bigram,
       count(*) FILTER (WHERE longest = 3) AS n_trigram
FROM texts LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
