-- builds on: market_volatility, usable_articles
WITH days AS (
    SELECT ticker, news_date, avg(tone) AS tone, count(*) AS n FROM usable_articles GROUP BY ticker, news_date
)
SELECT m.ticker, trade_date, close_price, rolling_std,
       avg(tone) FILTER (trade_date - news_date < 3) AS tone_3d,
       avg(tone) FILTER (trade_date - news_date < 7) AS tone_7d,
       avg(tone) AS tone_14d, coalesce(sum(n), 0)::BIGINT AS news_14d
FROM market_volatility m
LEFT JOIN days d ON d.ticker = m.ticker AND news_date BETWEEN trade_date - 13 AND trade_date
GROUP BY ALL
