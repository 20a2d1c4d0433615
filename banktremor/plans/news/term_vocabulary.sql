-- builds on: sentence_terms, usable_sentences
WITH chosen AS (
    SELECT term, count(*) AS doc_freq, sum(term_count)::BIGINT AS total_count
    FROM sentence_terms GROUP BY term HAVING count(*) >= 2
    ORDER BY total_count DESC, term LIMIT 50000
)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, doc_freq, total_count,
       ln((1 + (SELECT count(*) FROM usable_sentences)) / (1 + doc_freq)) + 1 AS idf
FROM chosen
