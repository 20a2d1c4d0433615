WITH usable AS (
    SELECT geoid, geometry FROM boundaries
    WHERE len(geometry) > 0
      AND len(list_filter(geometry, lambda polygon: coalesce(len(polygon), 0) = 0)) = 0
      AND len(list_filter(flatten(geometry),
                          lambda ring: (len(ring) >= 4 AND ring[1] = ring[-1]) IS NOT TRUE)) = 0
      AND len(list_filter(flatten(flatten(geometry)),
                          lambda v: (len(v) = 2 AND isfinite(v[1]) AND isfinite(v[2])) IS NOT TRUE)) = 0
), polygons AS (
    SELECT geoid, generate_subscripts(geometry, 1)::INT AS polygon_no, unnest(geometry) AS polygon FROM usable
), rings AS (
    SELECT geoid, polygon_no, generate_subscripts(polygon, 1)::INT AS ring_no, unnest(polygon) AS ring
    FROM polygons
)
SELECT geoid, polygon_no, ring_no, generate_subscripts(ring, 1)::INT AS vertex_no,
       unnest(ring)[1] AS lon, unnest(ring)[2] AS lat
FROM rings
