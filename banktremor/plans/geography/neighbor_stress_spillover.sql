-- builds on: labeled_panel, named_boundaries, area_adjacency
WITH units AS (
    SELECT geoid, year, bad_year FROM named_boundaries JOIN labeled_panel ON stname = name WHERE droa IS NOT NULL
), exposed AS (
    SELECT own.geoid, own.year, own.bad_year, avg(other.bad_year) AS part
    FROM units own
    LEFT JOIN area_adjacency a ON a.geoid = own.geoid
    LEFT JOIN units other ON other.geoid = a.neighbor_geoid AND other.year = own.year
    GROUP BY ALL
)
SELECT e.bad_year,
       CASE WHEN part IS NULL THEN 'isolated' WHEN part = 0 THEN 'none'
            WHEN part <= 0.5 THEN 'some' ELSE 'most' END AS bad_neighbors,
       count(*) AS n_observations, avg(later.bad_year) AS next_bad_rate
FROM exposed e JOIN units later ON later.geoid = e.geoid AND later.year = e.year + 1
GROUP BY ALL
