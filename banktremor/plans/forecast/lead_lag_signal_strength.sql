-- builds on: forecast_feature_table
WITH targets AS (
    SELECT *, unnest([1, 2]) AS horizon, unnest([droa_f1, droa_f2]) AS y
    FROM (SELECT * FROM forecast_feature_table UNION ALL BY NAME SELECT NULL AS stname)
), pairs AS (
    SELECT horizon, y,
           unnest(['roa', 'droa', 'dasset', 'ddep', 'dbanks', 'nim', 'news_count', 'tone_mean',
                   'tone_neg_share', 'tone_dispersion', 'policy_news_share']) AS feature,
           unnest([roa, droa, dasset, ddep, dbanks, nim, news_count, tone_mean,
                   tone_neg_share, tone_dispersion, policy_news_share]) AS x
    FROM targets
)
SELECT feature, horizon, count(x + y) AS n_pairs,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN corr(y, x) END AS correlation
FROM pairs
GROUP BY feature, horizon
