-- builds on: typed_fundamentals
SELECT stname, year, row_id, asset, netinc, dep, banks, nim, numemp, remark
FROM typed_fundamentals
WHERE stname IS NOT NULL AND year IS NOT NULL AND asset IS NOT NULL AND netinc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stname, year ORDER BY row_id DESC) = 1
