-- builds on: labeled_panel
WITH forecasts AS (
    SELECT year, bad_year, sum(bad_year) OVER earlier / nullif(count(*) OVER earlier, 0) AS p
    FROM labeled_panel WHERE droa IS NOT NULL
    WINDOW earlier AS (PARTITION BY stname ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), ranked AS (
    SELECT *, avg(bad_year) OVER (PARTITION BY year ORDER BY p DESC) AS precision_here,
           rank() OVER (PARTITION BY year ORDER BY p)
               + (count(*) OVER (PARTITION BY year, p) - 1) / 2 AS mid_rank
    FROM forecasts WHERE p IS NOT NULL
)
SELECT year, count(*) AS n_rows, sum(bad_year)::BIGINT AS n_bad, avg((p - bad_year) ** 2) AS brier,
       avg(precision_here) FILTER (bad_year = 1) AS average_precision,
       (sum(mid_rank * bad_year) - n_bad * (n_bad + 1) / 2) / nullif(n_bad * (n_rows - n_bad), 0) AS roc_auc
FROM ranked
GROUP BY year
