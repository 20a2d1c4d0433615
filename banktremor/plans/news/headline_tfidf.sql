-- builds on: regulatory_headlines, term_vocabulary
WITH titles AS (
    SELECT DISTINCT headline_id, regexp_extract_all(lower(title), '[\pL\pN_]{2,}') AS parts
    FROM regulatory_headlines
), tokens AS (
    SELECT headline_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS position FROM titles
), kept AS (
    SELECT headline_id, token, lead(token) OVER (PARTITION BY headline_id ORDER BY position) AS follower
    FROM tokens ANTI JOIN stop_words ON word = token
), weighted AS (
    SELECT headline_id, term, term_index, count(*) * idf AS raw
    FROM (SELECT headline_id, unnest([token, token || ' ' || follower]) AS term FROM kept)
    JOIN term_vocabulary USING (term)
    GROUP BY headline_id, term, term_index, idf
)
SELECT headline_id, term, term_index, raw / sqrt(sum(raw ** 2) OVER (PARTITION BY headline_id)) AS weight
FROM weighted
