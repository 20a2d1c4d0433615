-- builds on: article_area_tags
-- The threshold is the normal quantile that leaves 1% for the eleven splits of twelve quarters together.
WITH known AS (
    SELECT DISTINCT article_id, tone, make_timestamp(epoch_us(greatest(published_at, received_at))) AS known_at,
           (year(known_at) * 4 + quarter(known_at) - 1)::INT AS period
    FROM articles WHERE published_at IS NOT NULL AND isfinite(tone)
), noise AS (
    SELECT DISTINCT period, stddev_pop(tone) OVER (ORDER BY period) AS deviation FROM known
), tagged AS (
    SELECT stname, period, tone FROM known JOIN article_area_tags USING (article_id)
), quarters AS (
    SELECT stname, period, count(*) AS news_count, avg(tone) AS tone_mean FROM tagged GROUP BY ALL
), splits AS (
    SELECT stname, own.period, own.period - cut.period AS quarters_since,
           avg(tone) FILTER (news.period < cut.period) AS level_before,
           avg(tone) FILTER (news.period >= cut.period) AS level_after,
           (level_before - level_after)
               / sqrt(1 / count_if(news.period < cut.period) + 1 / count_if(news.period >= cut.period)) AS contrast
    FROM quarters own JOIN quarters cut USING (stname) JOIN tagged news USING (stname)
    WHERE cut.period BETWEEN own.period - 11 AND own.period AND news.period BETWEEN own.period - 11 AND own.period
    GROUP BY stname, own.period, cut.period
), best AS (
    SELECT * FROM splits WHERE level_before IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stname, period ORDER BY round(contrast, 9) DESC, quarters_since DESC) = 1
), scored AS (
    SELECT stname, period // 4 AS year, period % 4 + 1 AS quarter, news_count, tone_mean, quarters_since, level_before,
           level_after, contrast / nullif(deviation, 0) AS drop_score,
           coalesce(drop_score > 3.118428612, false) AS is_alarm
    FROM quarters JOIN noise USING (period) LEFT JOIN best USING (stname, period)
)
SELECT *, is_alarm AND NOT lag(is_alarm, 1, false) OVER (PARTITION BY stname ORDER BY year, quarter) AS is_new_alarm
FROM scored
