-- builds on: labeled_panel, area_tone_index, named_boundaries
WITH cases AS (
    SELECT pstalp, try_cast(regexp_extract(
        failyr, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE) AS year
    FROM failures WHERE restype = 'FAILURE'
), events AS (
    SELECT DISTINCT name, year FROM cases JOIN named_boundaries ON stusps = pstalp
    WHERE year BETWEEN 1 AND 9999 AND year = floor(year)
), observations AS (
    SELECT (p.year - e.year)::INT AS year_offset, p.droa, p.dnim, p.bad_year, t.tone_mean
    FROM events e
    JOIN labeled_panel p ON p.stname = e.name
    LEFT JOIN area_tone_index t ON t.stname = p.stname AND t.year = p.year AND t.quarter = 0
)
SELECT year_offset, count(bad_year) AS n_observations, avg(droa) AS avg_droa, avg(dnim) AS avg_dnim,
       avg(bad_year) AS bad_year_share, count(tone_mean) AS n_with_news, avg(tone_mean) AS avg_tone
FROM unnest([-3, -2, -1, 0, 1, 2, 3]) AS offsets(year_offset) LEFT JOIN observations USING (year_offset)
GROUP BY year_offset
