-- builds on: market_volatility, daily_tone_smoothing
WITH signals AS (
    SELECT *, unnest(['tone_mean', 'tone_dispersion']) AS signal, unnest([tone_mean, tone_dispersion]) AS x
    FROM market_volatility LEFT JOIN daily_tone_smoothing ON news_date = trade_date
)
SELECT ticker, trade_date, signal, x, unnest(['rolling_std', 'true_range', 'daily_return']) AS metric,
       unnest([rolling_std, true_range, daily_return]) AS y
FROM signals
