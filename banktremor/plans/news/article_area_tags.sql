WITH phrases AS (
    SELECT DISTINCT regexp_extract_all(lower(phrase), '[\pL\pN]+') AS words,
           regexp_replace(stname, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stname
    FROM area_aliases
), phrase_words AS (
    SELECT words, stname, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM phrases
), body_words AS (
    SELECT article_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM (SELECT DISTINCT article_id, regexp_extract_all(lower(body), '[\pL\pN]+') AS words FROM articles)
), matches AS (
    SELECT article_id, stname, b.position - p.position + 1 AS start
    FROM body_words b JOIN phrase_words p USING (word)
    WHERE stname <> ''
    GROUP BY article_id, stname, words, start
    HAVING count(*) = len(words)
)
SELECT article_id, stname, min(start)::INT AS first_word FROM matches GROUP BY article_id, stname
