-- builds on: market_volatility, daily_tone_smoothing
SELECT ticker, trade_date, close_price, daily_return, rolling_std, true_range,
       news_count, tone_mean, tone_dispersion, tone_7d AS tone_smooth
FROM market_volatility JOIN daily_tone_smoothing ON news_date = trade_date
