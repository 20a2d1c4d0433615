-- builds on: labeled_panel, named_boundaries, area_adjacency
WITH RECURSIVE members AS (
    SELECT year, geoid, severity FROM named_boundaries JOIN labeled_panel ON stname = name WHERE bad_year = 1
), reach AS (
    SELECT year, geoid, geoid AS reached, severity FROM members
    UNION
    SELECT r.year, r.geoid, m.geoid, m.severity
    FROM reach r
    JOIN area_adjacency a ON a.geoid = r.reached
    JOIN members m ON m.geoid = a.neighbor_geoid AND m.year = r.year
)
SELECT year, geoid, min(reached) AS cluster_id, count(*) AS cluster_size, sum(severity) AS cluster_severity
FROM reach
GROUP BY year, geoid
