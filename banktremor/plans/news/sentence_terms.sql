-- builds on: usable_sentences
WITH tokens AS (
    SELECT sentence_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS position
    FROM (SELECT sentence_id, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS parts FROM usable_sentences)
), kept AS (
    SELECT sentence_id, token, lead(token) OVER (PARTITION BY sentence_id ORDER BY position) AS follower
    FROM tokens ANTI JOIN stop_words ON word = token
)
SELECT sentence_id, term, count(*) AS term_count
FROM (SELECT sentence_id, unnest([token, token || ' ' || follower]) AS term FROM kept)
WHERE term IS NOT NULL
GROUP BY sentence_id, term
