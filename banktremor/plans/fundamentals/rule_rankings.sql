-- builds on: labeled_panel
WITH candidates AS (
    SELECT unnest(['worst_droa', 'lowest_roa']) AS policy, unnest([droa_l1, roa_l1]) AS rule_value, *
    FROM labeled_panel
)
SELECT policy, year,
       (row_number() OVER (PARTITION BY policy, year ORDER BY rule_value, stname))::INT AS rank_no,
       stname, rule_value, bad_year, severity
FROM candidates
WHERE rule_value IS NOT NULL
