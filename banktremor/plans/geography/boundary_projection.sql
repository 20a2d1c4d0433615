-- builds on: boundary_vertices
WITH angles AS (
    SELECT *, radians(lat) AS p, radians(45) AS c, radians(lon + 100) AS d,
           1 + sin(c) * sin(p) + cos(c) * cos(p) * cos(d) AS closeness,
           CASE WHEN closeness > 1e-15 THEN sqrt(2 / closeness) END AS k
    FROM boundary_vertices
)
SELECT geoid, polygon_no, ring_no, vertex_no, 6370997 * k * cos(p) * sin(d) AS x,
       6370997 * k * (cos(c) * sin(p) - sin(c) * (cos(p) * cos(d))) AS y
FROM angles
