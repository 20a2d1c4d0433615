-- builds on: split_feature_values, feature_statistics
WITH scaled AS (
    SELECT *, coalesce(value, fill_value) / divisor AS x
    FROM split_feature_values JOIN feature_statistics USING (feature)
)
SELECT stname, year, split,
       max(x) FILTER (feature = 'roa_l1') AS roa_l1,
       max(x) FILTER (feature = 'droa_l1') AS droa_l1,
       max(x) FILTER (feature = 'dasset') AS dasset,
       max(x) FILTER (feature = 'ddep') AS ddep,
       max(x) FILTER (feature = 'dbanks') AS dbanks,
       max(x) FILTER (feature = 'nim') AS nim,
       max(x) FILTER (feature = 'news_count') AS news_count,
       bad_year, severity
FROM scaled
GROUP BY ALL
