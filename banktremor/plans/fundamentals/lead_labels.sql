-- builds on: labeled_panel
SELECT p.stname, p.year,
       one.droa AS droa_f1, one.bad_year AS bad_year_f1, one.severity AS severity_f1,
       two.droa AS droa_f2, two.bad_year AS bad_year_f2, two.severity AS severity_f2
FROM labeled_panel p
LEFT JOIN labeled_panel one ON one.stname = p.stname AND one.year = p.year + 1
LEFT JOIN labeled_panel two ON two.stname = p.stname AND two.year = p.year + 2
