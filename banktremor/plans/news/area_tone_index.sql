-- builds on: usable_articles, article_area_tags
WITH tagged AS (
    SELECT stname, year(news_date)::INT AS year, unnest([0, quarter(news_date)::INT]) AS quarter, tone,
           regexp_matches(lower(body), 'fdic|sec|fed|regulation|bank run|regional bank|stress test') AS policy
    FROM usable_articles JOIN article_area_tags USING (article_id)
)
SELECT stname, year, quarter, count(*) AS news_count, avg(tone) AS tone_mean,
       avg((tone < 0)::INT) AS tone_neg_share, stddev_samp(tone) AS tone_dispersion,
       avg(policy::INT) AS policy_news_share
FROM tagged
GROUP BY stname, year, quarter
