-- builds on: timed_headlines, fundamentals_clean
SELECT headline_id, title, stock, news_date, year
FROM timed_headlines
WHERE len(found) > 0
  AND year >= (SELECT coalesce(max(year) - 10, 2010) FROM fundamentals_clean)
  AND year <= (SELECT coalesce(max(year), 2024) FROM fundamentals_clean)
