-- builds on: market_volatility, bank_areas
WITH tickers AS (
    SELECT ticker, window_name, stddev_samp(daily_return) AS volatility,
           arg_max(close_price, trade_date) / arg_min(close_price, trade_date) - 1 AS total_return
    FROM (SELECT *, unnest(['crisis', 'full']) AS window_name FROM market_volatility)
    WHERE window_name = 'full' OR trade_date BETWEEN DATE '2020-03-01' AND DATE '2020-04-30'
    GROUP BY ticker, window_name HAVING count(*) >= 2
)
SELECT stname, window_name, count(*) AS n_tickers, avg(total_return) AS avg_return,
       avg(volatility) AS avg_volatility, min(total_return) AS worst_return
FROM tickers JOIN listings USING (ticker) JOIN bank_areas USING (cert)
GROUP BY stname, window_name
