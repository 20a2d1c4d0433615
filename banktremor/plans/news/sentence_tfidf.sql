-- builds on: sentence_terms, term_vocabulary, usable_sentences
SELECT sentence_id, term, label,
       term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY sentence_id)) AS weight
FROM sentence_terms JOIN term_vocabulary USING (term) JOIN usable_sentences USING (sentence_id)
