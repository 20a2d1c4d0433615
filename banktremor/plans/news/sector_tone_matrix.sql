-- builds on: usable_articles
SELECT news_date, count(*) AS news_count,
       avg(tone) FILTER (sector = 'banking') AS banking,
       avg(tone) FILTER (sector = 'technology') AS technology,
       avg(tone) FILTER (sector = 'energy') AS energy,
       avg(tone) FILTER (sector NOT IN ('banking', 'technology', 'energy')) AS other_sectors,
       banking - avg(tone) FILTER (sector <> 'banking') AS banking_gap
FROM usable_articles JOIN listings USING (ticker)
WHERE sector IS NOT NULL
GROUP BY news_date
