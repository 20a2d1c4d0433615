-- builds on: filings_upsert
WITH ratios AS (
    SELECT *, netinc / nullif(asset, 0) AS roa FROM filings_upsert WHERE asset IS NOT NULL AND netinc IS NOT NULL
), lagged AS (
    SELECT *, lag(roa) OVER w AS roa_l1, roa - lag(roa) OVER w AS droa,
           (asset - lag(asset) OVER w) / nullif(lag(asset) OVER w, 0) AS dasset,
           (dep - lag(dep) OVER w) / nullif(lag(dep) OVER w, 0) AS ddep
    FROM ratios
    WINDOW w AS (PARTITION BY cert ORDER BY repdte)
), thresholds AS (
    SELECT cert, list(droa ORDER BY droa)[(count(*) + 3) // 5 + 1] AS upper_neighbor
    FROM lagged WHERE droa IS NOT NULL GROUP BY cert
)
SELECT cert, repdte, roa, roa_l1, droa, lag(droa) OVER (PARTITION BY cert ORDER BY repdte) AS droa_l1,
       dasset, ddep, nim, CASE WHEN droa < upper_neighbor THEN 1 ELSE 0 END AS bad_quarter,
       CASE WHEN droa < 0 THEN -droa WHEN droa >= 0 THEN 0 END AS severity
FROM lagged LEFT JOIN thresholds USING (cert)
