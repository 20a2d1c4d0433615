-- builds on: labeled_panel
WITH changes AS (
    SELECT p.stname, p.year, p.roa, p.bad_year AS bridged_label, p.roa - q.roa AS droa,
           p.year - lag(p.year) OVER (PARTITION BY p.stname ORDER BY p.year) - 1 AS gap_years,
           (p.asset - q.asset) / nullif(q.asset, 0) AS dasset, (p.dep - q.dep) / nullif(q.dep, 0) AS ddep,
           (p.banks - q.banks) / nullif(q.banks, 0) AS dbanks, (p.nim - q.nim) / nullif(q.nim, 0) AS dnim
    FROM labeled_panel p LEFT JOIN labeled_panel q ON q.stname = p.stname AND q.year = p.year - 1
), thresholds AS (
    SELECT stname, list(droa ORDER BY droa)[(count(*) + 3) // 5 + 1] AS upper_neighbor
    FROM changes WHERE droa IS NOT NULL GROUP BY stname
)
SELECT c.stname, c.year, c.gap_years, c.roa, c.droa, earlier.droa AS droa_l1,
       c.dasset, c.ddep, c.dbanks, c.dnim,
       CASE WHEN c.droa < upper_neighbor THEN 1 ELSE 0 END AS bad_year,
       CASE WHEN c.droa < 0 THEN -c.droa WHEN c.droa >= 0 THEN 0 END AS severity,
       bad_year <> c.bridged_label AS label_differs
FROM changes c
LEFT JOIN changes earlier ON earlier.stname = c.stname AND earlier.year = c.year - 1
LEFT JOIN thresholds t ON t.stname = c.stname
