-- builds on: named_boundaries, bad_year_share_map
WITH divisions AS (
    SELECT division, count(*) AS n, avg(bad_year_share) AS mean, var_samp(bad_year_share) / count(*) AS v
    FROM named_boundaries JOIN bad_year_share_map USING (geoid)
    WHERE division IS NOT NULL AND bad_year_share IS NOT NULL
    GROUP BY division
)
SELECT a.division AS division_a, b.division AS division_b, a.n AS n_a, b.n AS n_b,
       a.mean AS mean_a, b.mean AS mean_b, sqrt(a.v + b.v) AS std_error,
       a.mean - b.mean - 1.96 * std_error AS ci_low, a.mean - b.mean + 1.96 * std_error AS ci_high,
       (a.mean - b.mean) / nullif(std_error, 0) AS welch_t,
       nullif(a.v + b.v, 0) ** 2 / (a.v ** 2 / (a.n - 1) + b.v ** 2 / (b.n - 1)) AS welch_df
FROM divisions a JOIN divisions b ON a.division < b.division
