-- builds on: labeled_panel
WITH long AS (
    SELECT bad_year, droa,
           unnest(['roa_l1', 'droa_l1', 'dasset', 'ddep', 'dbanks', 'nim']) AS feature,
           unnest([roa_l1, droa_l1, dasset, ddep, dbanks, nim]) AS value
    FROM labeled_panel
), ranked AS (
    SELECT feature, bad_year,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM long WHERE value IS NOT NULL AND droa IS NOT NULL
)
SELECT feature, count(*) FILTER (bad_year = 1) AS n_bad, count(*) FILTER (bad_year = 0) AS n_other,
       (sum(mid_rank * bad_year) - n_bad * (n_bad + 1) / 2) / nullif(n_bad * n_other, 0) AS auc
FROM unnest(['roa_l1', 'droa_l1', 'dasset', 'ddep', 'dbanks', 'nim']) AS features(feature)
LEFT JOIN ranked USING (feature)
GROUP BY feature
