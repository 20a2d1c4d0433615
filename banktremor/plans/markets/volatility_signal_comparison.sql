-- builds on: market_volatility, price_tone_overlay, daily_tone_smoothing
WITH days AS (
    SELECT [own.tone_7d, tone_dispersion, m.rolling_std,
            volume / nullif(avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), 0)] AS signals,
           [lead(daily_return, 1) OVER w, lead(daily_return, 2) OVER w, lead(daily_return, 5) OVER w] AS moves
    FROM market_volatility m
    JOIN price_tone_overlay own USING (ticker, trade_date)
    LEFT JOIN daily_tone_smoothing ON news_date = trade_date
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
    UNION ALL SELECT NULL, NULL
), pairs AS (
    SELECT horizon, y, unnest(['tone_7d', 'tone_dispersion', 'rolling_std', 'relative_volume']) AS signal,
           unnest(signals) AS x
    FROM (SELECT signals, unnest([1, 2, 5]) AS horizon, abs(unnest(moves)) AS y FROM days)
)
SELECT signal, horizon, count(x + y) AS n_pairs,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN corr(y, x) END AS correlation
FROM pairs
GROUP BY signal, horizon
