-- builds on: bank_quarter_panel, bank_areas
SELECT stname, repdte, (row_number() OVER (PARTITION BY stname, repdte ORDER BY droa_l1, cert))::INT AS rank_no,
       cert, name, droa_l1, bad_quarter, count(*) OVER (PARTITION BY stname, repdte) AS n_candidates
FROM bank_quarter_panel JOIN bank_areas USING (cert)
WHERE droa_l1 IS NOT NULL
QUALIFY rank_no <= 3
