-- builds on: labeled_panel, named_boundaries
SELECT stname, count(*) AS n_years, sum(bad_year)::BIGINT AS bad_year_count, avg(bad_year) AS bad_year_share,
       avg(roa) AS avg_roa, avg(droa) AS avg_droa, avg(severity) AS avg_severity,
       sum(severity) AS cumulative_negative_droa, min(droa) AS worst_droa,
       avg(severity) FILTER (bad_year = 1) AS avg_severity_bad_year,
       first(year ORDER BY droa, year) FILTER (droa IS NOT NULL) AS worst_year,
       min(droa) AS worst_droa_year_value
FROM labeled_panel
WHERE year BETWEEN 2014 AND 2020 AND lower(stname) IN (SELECT lower(name) FROM named_boundaries)
GROUP BY stname
