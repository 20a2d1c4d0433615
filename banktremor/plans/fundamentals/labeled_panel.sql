-- builds on: fundamentals_clean
WITH ratios AS (
    SELECT * EXCLUDE (row_id), netinc / nullif(asset, 0) AS roa FROM fundamentals_clean
), lagged AS (
    SELECT *, lag(roa) OVER w AS roa_l1, roa - lag(roa) OVER w AS droa,
           lag(asset) OVER w AS asset_l1, lag(dep) OVER w AS dep_l1,
           lag(banks) OVER w AS banks_l1, lag(nim) OVER w AS nim_l1
    FROM ratios
    WINDOW w AS (PARTITION BY stname ORDER BY year)
), thresholds AS (
    -- A value is below the interpolated quantile exactly if it is below the quantile's upper neighbour.
    SELECT stname, list(droa ORDER BY droa)[(count(*) + 3) // 5 + 1] AS upper_neighbor
    FROM lagged WHERE droa IS NOT NULL GROUP BY stname
)
SELECT stname, year, asset, netinc, dep, banks, nim, numemp, remark, roa, roa_l1, droa,
       lag(droa) OVER (PARTITION BY stname ORDER BY year) AS droa_l1,
       asset_l1, (asset - asset_l1) / nullif(asset_l1, 0) AS dasset,
       dep_l1, (dep - dep_l1) / nullif(dep_l1, 0) AS ddep,
       banks_l1, (banks - banks_l1) / nullif(banks_l1, 0) AS dbanks,
       nim_l1, (nim - nim_l1) / nullif(nim_l1, 0) AS dnim,
       CASE WHEN droa < upper_neighbor THEN 1 ELSE 0 END AS bad_year,
       CASE WHEN droa < 0 THEN -droa WHEN droa >= 0 THEN 0 END AS severity
FROM lagged LEFT JOIN thresholds USING (stname)
