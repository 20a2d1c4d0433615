-- builds on: area_centroids
WITH distances AS (
    SELECT a.geoid, b.geoid AS neighbor_geoid,
           sqrt((a.centroid_x - b.centroid_x) ** 2 + (a.centroid_y - b.centroid_y) ** 2) AS distance_m
    FROM area_centroids a JOIN area_centroids b ON a.geoid <> b.geoid
)
SELECT geoid, (row_number() OVER (PARTITION BY geoid ORDER BY distance_m, neighbor_geoid))::INT AS rank_no,
       neighbor_geoid, distance_m
FROM distances WHERE distance_m IS NOT NULL
QUALIFY rank_no <= 8
