-- builds on: filings_upsert, bank_areas
WITH shares AS (
    SELECT stname, repdte, dep, dep / sum(dep) OVER (PARTITION BY stname, repdte) AS share
    FROM filings_upsert JOIN bank_areas USING (cert)
    WHERE dep > 0
)
SELECT stname, repdte, count(*) AS n_banks, sum(dep)::BIGINT AS total_dep, max(share) AS top_share,
       sum((100 * share) ** 2) AS hhi
FROM shares
GROUP BY stname, repdte
