-- builds on: price_tone_overlay
WITH days AS (
    SELECT *, coalesce(rolling_std > 0.02 AND tone_7d < 0, false) AS stressed,
           trade_date = max(trade_date) OVER (PARTITION BY ticker) AS is_last
    FROM price_tone_overlay
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date)
              - row_number() OVER (PARTITION BY ticker, stressed ORDER BY trade_date) AS run
    FROM days
)
SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS n_days,
       max(rolling_std) AS peak_std, min(tone_7d) AS worst_tone, bool_or(is_last) AS is_open
FROM runs WHERE stressed
GROUP BY ticker, run
