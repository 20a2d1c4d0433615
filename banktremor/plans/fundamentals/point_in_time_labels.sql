-- builds on: labeled_panel
WITH histories AS (
    SELECT p.stname, p.year, p.droa, p.bad_year, count(q.droa) AS n_history,
           list(q.droa ORDER BY q.droa NULLS LAST) AS sorted
    FROM labeled_panel p LEFT JOIN labeled_panel q ON q.stname = p.stname AND q.year < p.year
    GROUP BY ALL
), neighbors AS (
    SELECT *, sorted[(n_history - 1) // 5 + 1] AS low, sorted[(n_history + 3) // 5 + 1] AS high FROM histories
)
SELECT stname, year, droa, n_history,
       low + (high - low) * ((n_history - 1) % 5) / 5 AS threshold,
       CASE WHEN droa < threshold THEN 1 ELSE 0 END AS bad_year_then,
       bad_year_then <> bad_year AS label_differs
FROM neighbors
