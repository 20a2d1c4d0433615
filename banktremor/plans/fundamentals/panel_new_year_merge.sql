-- builds on: labeled_panel
WITH old_thresholds AS (
    SELECT stname, list(droa ORDER BY droa)[(count(*) + 3) // 5 + 1] AS upper_neighbor
    FROM labeled_panel
    WHERE droa IS NOT NULL AND year < (SELECT max(year) FROM labeled_panel)
    GROUP BY stname
), compared AS (
    SELECT *, CASE WHEN year = (SELECT max(year) FROM labeled_panel) THEN NULL
                   WHEN droa < upper_neighbor THEN 1 ELSE 0 END AS old_bad_year
    FROM labeled_panel LEFT JOIN old_thresholds USING (stname)
)
SELECT stname, year, if(old_bad_year IS NULL, 'inserted', 'relabeled') AS change_kind,
       old_bad_year, bad_year, droa, severity
FROM compared
WHERE old_bad_year IS DISTINCT FROM bad_year
