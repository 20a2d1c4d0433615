-- builds on: labeled_panel, holdout_split
SELECT stname, year, split, s.bad_year, s.severity,
       unnest(['roa_l1', 'droa_l1', 'dasset', 'ddep', 'dbanks', 'nim', 'news_count']) AS feature,
       unnest([roa_l1, droa_l1, dasset, ddep, dbanks, nim, news_count]) AS value
FROM holdout_split s JOIN labeled_panel USING (stname, year)
