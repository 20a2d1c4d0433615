-- builds on: labeled_panel
SELECT year, count(*) AS n_rows, sum((severity - greatest(-droa_l1, 0)) ** 2) AS sse,
       if(min(severity) = max(severity), 0, var_pop(severity) * count(*)) AS sst,
       1 - sse / nullif(sst, 0) AS r2
FROM labeled_panel
WHERE severity IS NOT NULL AND droa_l1 IS NOT NULL
GROUP BY year
