-- builds on: tone_volatility_pairs
SELECT ticker, signal, metric, count(x + y) AS n_days,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN corr(y, x) END AS correlation
FROM tone_volatility_pairs
GROUP BY ticker, signal, metric
