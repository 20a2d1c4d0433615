SELECT DISTINCT article_id, ticker, body, tone,
       make_timestamp(epoch_us(published_at))::DATE AS news_date,
       (epoch_us(received_at) - epoch_us(published_at)) / 3600e6 AS hours_late
FROM articles
WHERE published_at IS NOT NULL AND isfinite(tone)
