-- builds on: labeled_panel
WITH spells AS (
    SELECT min(later.year) FILTER (later.roa >= bad.roa_l1) AS recovered_in,
           coalesce(recovered_in, max(later.year)) - bad.year AS years_after
    FROM labeled_panel AS bad JOIN labeled_panel AS later ON later.stname = bad.stname AND later.year > bad.year
    WHERE bad.bad_year = 1
    GROUP BY bad.stname, bad.year
), ended AS (
    SELECT years_after, count(recovered_in) AS n_recovered, count(*) - n_recovered AS n_censored,
           (SELECT count(*) FROM spells AS longer WHERE longer.years_after >= spells.years_after) AS n_at_risk
    FROM spells
    GROUP BY years_after
)
SELECT *, product(1 - n_recovered / n_at_risk) OVER (ORDER BY years_after) AS share_unrecovered
FROM ended
