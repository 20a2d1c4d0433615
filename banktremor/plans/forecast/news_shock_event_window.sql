-- builds on: area_tone_shifts, labeled_panel
WITH windows AS (
    SELECT stname, year AS shock_year, quarter AS shock_quarter, unnest([-3, -2, -1, 0, 1, 2, 3]) AS year_offset,
           level_before, level_after
    FROM area_tone_shifts WHERE level_after < level_before
)
SELECT w.*, t.tone_mean, p.droa, p.dnim, p.bad_year
FROM windows w
LEFT JOIN area_tone_index t ON t.stname = w.stname AND t.year = shock_year + year_offset AND t.quarter = 0
LEFT JOIN labeled_panel p ON p.stname = w.stname AND p.year = shock_year + year_offset
