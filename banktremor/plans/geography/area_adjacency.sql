-- builds on: boundary_vertices
WITH steps AS (
    SELECT geoid, [lon, lat] AS a,
           lead([lon, lat]) OVER (PARTITION BY geoid, polygon_no, ring_no ORDER BY vertex_no) AS b
    FROM boundary_vertices
), segments AS (
    SELECT DISTINCT geoid, list_sort([a, b]) AS segment FROM steps WHERE a <> b
)
SELECT own.geoid, other.geoid AS neighbor_geoid, count(*) AS shared_segments
FROM segments own JOIN segments other ON own.segment = other.segment AND own.geoid <> other.geoid
GROUP BY ALL
