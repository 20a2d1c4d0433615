WITH days AS (
    SELECT * FROM price_bars WHERE isfinite(close_price) AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id DESC) = 1
), moves AS (
    SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous,
           close_price / previous - 1 AS daily_return
    FROM days
)
SELECT ticker, trade_date, close_price, volume, daily_return,
       CASE WHEN count(daily_return) OVER recent = 20 THEN stddev_samp(daily_return) OVER recent END AS rolling_std,
       CASE WHEN isfinite(high_price) AND high_price > 0 AND isfinite(low_price) AND low_price > 0 THEN
           greatest(high_price - low_price, abs(high_price - previous), abs(low_price - previous))
       END AS true_range
FROM moves
WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
