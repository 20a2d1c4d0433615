-- builds on: labeled_panel, named_boundaries, area_centroids
SELECT geoid, name, b.stusps, count(year) AS n_years, avg(bad_year) AS bad_year_share,
       CASE WHEN n_years > 0 THEN centroid_x END AS label_x,
       CASE WHEN n_years > 0 THEN centroid_y END AS label_y
FROM named_boundaries b
JOIN area_centroids USING (geoid)
LEFT JOIN labeled_panel ON stname = name AND year BETWEEN 2014 AND 2020
GROUP BY geoid, name, b.stusps, centroid_x, centroid_y
