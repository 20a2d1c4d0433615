-- builds on: timed_headlines
WITH tried AS (
    SELECT *, regexp_replace(lower(title), '[\pL\pN_]+', '<\0>', 'g') AS bracketed,
           unnest(['fdic', 'sec', 'fed', 'regulation', 'bank run', 'regional bank', 'stress test']) AS keyword
    FROM timed_headlines WHERE year IS NOT NULL
)
SELECT year, keyword, count(*) AS n_headlines,
       count(*) FILTER (list_contains(found, keyword)) AS substring_count,
       count(*) FILTER (contains(bracketed, '<' || replace(keyword, ' ', '> <') || '>')) AS whole_word_count,
       count(*) FILTER (found = [keyword]) AS sole_count
FROM tried
GROUP BY year, keyword
