-- builds on: labeled_panel, named_boundaries, area_adjacency
WITH means AS (
    SELECT geoid, avg(severity) AS avg_severity
    FROM named_boundaries JOIN labeled_panel ON stname = name
    WHERE year BETWEEN 2014 AND 2020 AND severity IS NOT NULL
    GROUP BY geoid
), units AS (
    SELECT *, CASE WHEN min(avg_severity) OVER () < max(avg_severity) OVER () THEN
                  (avg_severity - avg(avg_severity) OVER ()) / stddev_pop(avg_severity) OVER () END AS z
    FROM means
)
SELECT own.geoid, own.avg_severity, own.z, count(other.geoid) AS n_neighbors, avg(other.z) AS spatial_lag,
       own.z * spatial_lag AS local_i,
       CASE WHEN spatial_lag IS NOT NULL THEN
           if(own.z > 0, 'H', 'L') || if(spatial_lag > 0, 'H', 'L') END AS quadrant
FROM units own
LEFT JOIN area_adjacency a ON a.geoid = own.geoid
LEFT JOIN units other ON other.geoid = a.neighbor_geoid
GROUP BY own.geoid, own.avg_severity, own.z
