-- builds on: boundary_projection
WITH shifted AS (
    SELECT *, min(x) OVER area AS x0, min(y) OVER area AS y0, x - x0 AS u, y - y0 AS v
    FROM boundary_projection
    WINDOW area AS (PARTITION BY geoid)
    QUALIFY count(x) OVER area = count(*) OVER area
), edges AS (
    SELECT *, lead(u) OVER ring AS next_u, lead(v) OVER ring AS next_v, u * next_v - next_u * v AS wedge
    FROM shifted
    WINDOW ring AS (PARTITION BY geoid, polygon_no, ring_no ORDER BY vertex_no)
), rings AS (
    SELECT geoid, if(ring_no = 1, 1, -1) * abs(sum(wedge)) / 2 AS area,
           x0 + sum((u + next_u) * wedge) / (3 * sum(wedge)) AS x,
           y0 + sum((v + next_v) * wedge) / (3 * sum(wedge)) AS y
    FROM edges GROUP BY geoid, polygon_no, ring_no, x0, y0 HAVING sum(wedge) <> 0
), shapes AS (
    SELECT geoid, sum(area) AS area_m2, sum(area * x) / sum(area) AS centroid_x,
           sum(area * y) / sum(area) AS centroid_y
    FROM rings GROUP BY geoid HAVING sum(area) > 1e-12 * abs(max(area))
)
SELECT geoid, stusps, area_m2, centroid_x, centroid_y FROM boundaries LEFT JOIN shapes USING (geoid)
