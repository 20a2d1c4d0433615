-- builds on: labeled_panel, regulatory_headlines
SELECT stname, year, if(year = max(year) OVER (), 'test', 'train') AS split, news_count, bad_year, severity
FROM labeled_panel JOIN (SELECT year, count(*) AS news_count FROM regulatory_headlines GROUP BY year) USING (year)
WHERE severity IS NOT NULL
