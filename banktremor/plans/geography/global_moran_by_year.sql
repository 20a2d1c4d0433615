-- builds on: labeled_panel, named_boundaries, area_adjacency
WITH units AS (
    SELECT geoid, year, droa, droa - avg(droa) OVER (PARTITION BY year) AS z
    FROM named_boundaries JOIN labeled_panel ON stname = name WHERE droa IS NOT NULL
), links AS (
    SELECT own.geoid, own.year, count(*) AS degree, sum(own.z * other.z) AS products
    FROM units own
    JOIN area_adjacency a ON a.geoid = own.geoid
    JOIN units other ON other.geoid = a.neighbor_geoid AND other.year = own.year
    GROUP BY ALL
), sums AS (
    SELECT year, count(*) AS n, coalesce(sum(degree), 0)::BIGINT AS w, sum(degree ** 2) AS d,
           sum(products) / sum(z ** 2) AS ratio, w > 0 AND min(droa) < max(droa) AS defined
    FROM units LEFT JOIN links USING (geoid, year) GROUP BY year
)
SELECT year, n AS n_areas, w AS n_links,
       CASE WHEN defined THEN n / w * ratio END AS moran_i,
       CASE WHEN defined THEN -1 / (n - 1) END AS expected_i,
       CASE WHEN defined AND w < n * (n - 1) THEN (moran_i - expected_i)
           / sqrt((2 * w * n ** 2 - 4 * n * d + 3 * w ** 2) / ((n ** 2 - 1) * w ** 2) - expected_i ** 2)
       END AS z_score
FROM sums
