-- builds on: labeled_panel, lead_labels, area_tone_index
SELECT stname, year, roa, droa, dasset, ddep, dbanks, nim, coalesce(news_count, 0) AS news_count,
       tone_mean, tone_neg_share, tone_dispersion, policy_news_share,
       droa_f1, bad_year_f1, severity_f1, droa_f2
FROM labeled_panel
JOIN lead_labels USING (stname, year)
LEFT JOIN (SELECT * FROM area_tone_index WHERE quarter = 0) USING (stname, year)
WHERE year BETWEEN (SELECT min(year) FROM area_tone_index) AND (SELECT max(year) FROM area_tone_index)
