-- builds on: area_rollup_from_filings, fundamentals_clean
WITH reported AS (
    SELECT * FROM fundamentals_clean WHERE year IN (SELECT year FROM area_rollup_from_filings)
)
SELECT stname, year,
       CASE WHEN f.n_reports IS NULL THEN 'reported' WHEN r.row_id IS NULL THEN 'filed' ELSE 'both' END AS source,
       f.asset AS filed_asset, r.asset AS reported_asset,
       (f.asset - r.asset) / nullif(abs(r.asset), 0) AS asset_gap,
       f.netinc AS filed_netinc, r.netinc AS reported_netinc,
       (f.netinc - r.netinc) / nullif(abs(r.netinc), 0) AS netinc_gap
FROM area_rollup_from_filings f FULL JOIN reported r USING (stname, year)
