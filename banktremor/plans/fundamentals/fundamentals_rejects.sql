-- builds on: typed_fundamentals, fundamentals_clean
SELECT t.row_id, t.stname, t.year,
       CASE WHEN t.stname IS NULL THEN 'missing_stname'
            WHEN t.year IS NULL THEN 'invalid_year'
            WHEN t.asset IS NULL THEN 'invalid_asset'
            WHEN t.netinc IS NULL THEN 'invalid_netinc'
            ELSE 'superseded' END AS reason,
       c.row_id AS kept_row_id
FROM typed_fundamentals t
LEFT JOIN fundamentals_clean c ON c.stname = t.stname AND c.year = t.year
WHERE t.row_id IS DISTINCT FROM c.row_id
