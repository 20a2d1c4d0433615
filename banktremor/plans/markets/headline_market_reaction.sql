-- builds on: market_volatility, regulatory_headlines
WITH days AS (
    SELECT *, lead(close_price, 4) OVER w / lag(close_price) OVER w - 1 AS return_5,
           lag(rolling_std) OVER w AS std_before
    FROM market_volatility
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT headline_id, stock, news_date, trade_date AS reaction_date, daily_return AS return_1, return_5,
       true_range, std_before
FROM regulatory_headlines
JOIN days ON ticker = stock AND trade_date BETWEEN news_date + 1 AND news_date + 7
QUALIFY row_number() OVER (PARTITION BY headline_id ORDER BY trade_date) = 1
