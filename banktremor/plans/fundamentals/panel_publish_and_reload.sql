-- builds on: labeled_panel
SELECT unnest(['parquet', 'csv']) AS file_format, year, count(*) AS n_rows, sum(bad_year)::BIGINT AS n_bad,
       count(droa) AS n_droa, sum(asset) AS total_asset, min(droa) AS min_droa,
       sum(coalesce(length(remark), 0))::BIGINT AS remark_chars
FROM labeled_panel
GROUP BY year
