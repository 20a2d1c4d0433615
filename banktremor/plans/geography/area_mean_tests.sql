-- builds on: labeled_panel
WITH observations AS (
    SELECT stname, severity, count(*) OVER rest AS m, avg(severity) OVER rest AS rest_mean,
           if(min(severity) OVER rest = max(severity) OVER rest, 0, 1) * var_samp(severity) OVER rest / m AS u
    FROM labeled_panel WHERE severity IS NOT NULL
    WINDOW rest AS (ORDER BY stname ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
), areas AS (
    SELECT stname, count(*) AS n_years, avg(severity) AS mean_severity, var_samp(severity) / count(*) AS v,
           min(m) AS m, min(rest_mean) AS rest_mean, min(u) AS u
    FROM observations GROUP BY stname
)
SELECT stname, n_years, mean_severity,
       mean_severity - 1.96 * sqrt(v) AS ci_low, mean_severity + 1.96 * sqrt(v) AS ci_high, rest_mean,
       (mean_severity - rest_mean) / sqrt(nullif(v + u, 0)) AS welch_t,
       nullif(v + u, 0) ** 2 / (v ** 2 / (n_years - 1) + u ** 2 / (m - 1)) AS welch_df
FROM areas
