-- builds on: bad_year_share_map
WITH units AS (
    SELECT *, count(*) OVER () AS n,
           CASE WHEN min(bad_year_share) OVER () < max(bad_year_share) OVER ()
                THEN (bad_year_share - avg(bad_year_share) OVER ()) / stddev_pop(bad_year_share) OVER () END AS z
    FROM bad_year_share_map WHERE label_x IS NOT NULL
), others AS (
    SELECT a.geoid, b.geoid AS other, b.z AS other_z, (row_number() OVER (
               PARTITION BY a.geoid ORDER BY sqrt((a.label_x - b.label_x) ** 2 + (a.label_y - b.label_y) ** 2), b.geoid
           ) <= 8)::INT / least(8, a.n - 1) AS w
    FROM units a JOIN units b ON a.geoid <> b.geoid
), lags AS (
    SELECT o.geoid, sum(o.w * o.other_z) AS spatial_lag, avg(o.other_z) AS mean,
           if(min(o.other_z) < max(o.other_z), var_pop(o.other_z), NULL) AS variance,
           sum((o.w + back.w) ** 2) / 2 AS s1, sum(o.w + back.w) ** 2 AS s2
    FROM others o JOIN others back ON (o.geoid, o.other) = (back.other, back.geoid)
    GROUP BY o.geoid
)
SELECT geoid, bad_year_share, z, spatial_lag, z * spatial_lag AS local_i,
       CASE WHEN n >= 10 THEN (spatial_lag - mean) / sqrt(variance / 8 * (n - 9) / (n - 2)) END AS lag_score,
       avg(z * spatial_lag) OVER () AS moran_i,
       CASE WHEN n >= 10 THEN (moran_i + 1 / (n - 1)) / sqrt(
           (sum(s1) OVER () - sum(s2) OVER () / n + 3) / (n ** 2 - 1) - 1 / (n - 1) ** 2
       ) END AS moran_z
FROM units LEFT JOIN lags USING (geoid)
