-- builds on: labeled_panel, regulatory_headlines
WITH years AS (
    SELECT year, count(*) AS n_rows,
           count(roa_l1 + droa_l1 + dasset + ddep + dbanks + nim + severity)
               FILTER (year IN (SELECT year FROM regulatory_headlines)) AS n_scored
    FROM labeled_panel GROUP BY year
)
SELECT *, min(year) OVER () AS first_year, max(year) OVER () AS last_year,
       year = coalesce(max(year) FILTER (n_scored > 0) OVER (), max(year) OVER ()) AS is_default
FROM years
