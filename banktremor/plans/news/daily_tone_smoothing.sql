-- builds on: usable_articles
WITH days AS (
    SELECT news_date, count(*) AS news_count, avg(tone) AS tone_mean, stddev_samp(tone) AS tone_dispersion
    FROM usable_articles GROUP BY news_date
)
SELECT *,
       avg(tone_mean) OVER (ORDER BY news_date RANGE INTERVAL 2 DAYS PRECEDING) AS tone_3d,
       avg(tone_mean) OVER (ORDER BY news_date RANGE INTERVAL 6 DAYS PRECEDING) AS tone_7d,
       avg(tone_mean) OVER (ORDER BY news_date RANGE INTERVAL 13 DAYS PRECEDING) AS tone_14d
FROM days
