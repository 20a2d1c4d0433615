-- builds on: filings_upsert, bank_areas
WITH reports AS (
    SELECT * REPLACE (coalesce(stname, '(unassigned)') AS stname), year(repdte)::INT AS year,
           repdte = max(repdte) OVER (PARTITION BY cert, year(repdte)) AS is_last
    FROM filings_upsert LEFT JOIN bank_areas USING (cert)
), totals AS (
    SELECT stname, year, count(DISTINCT cert) AS banks, count(*) AS n_reports,
           (sum(asset) FILTER (is_last))::BIGINT AS asset, (sum(dep) FILTER (is_last))::BIGINT AS dep,
           sum(netinc)::BIGINT AS netinc, sum(nim)::BIGINT AS nim
    FROM reports GROUP BY stname, year
)
SELECT *, netinc / nullif(asset, 0) AS roa FROM totals
