-- builds on: labeled_panel
WITH long AS (
    SELECT year, unnest(['roa', 'droa', 'dasset', 'ddep', 'dbanks', 'nim']) AS feature,
           unnest([roa, droa, dasset, ddep, dbanks, nim]) AS value
    FROM labeled_panel
), sides AS (
    SELECT feature, year, value, true AS own FROM long
    UNION ALL
    SELECT feature, year + 1, value, false FROM long
), shares AS (
    SELECT feature, year, count(*) FILTER (own) OVER trial AS n_values, count(*) FILTER (NOT own) OVER trial AS n_previous,
           count(*) FILTER (own) OVER so_far AS own_so_far, count(*) FILTER (NOT own) OVER so_far AS previous_so_far
    FROM sides
    WHERE value IS NOT NULL
    WINDOW trial AS (PARTITION BY feature, year), so_far AS (PARTITION BY feature, year ORDER BY value)
)
SELECT feature, year, n_values, n_previous, max(abs(own_so_far / n_values - previous_so_far / n_previous)) AS ks_distance
FROM shares
WHERE n_values > 0 AND n_previous > 0
GROUP BY ALL
