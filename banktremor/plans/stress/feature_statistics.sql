-- builds on: split_feature_values
WITH train AS (
    SELECT feature, value, coalesce(median(value) OVER (PARTITION BY feature), 0) AS fill_value,
           coalesce(value, fill_value) AS filled
    FROM split_feature_values WHERE split = 'train'
)
SELECT feature, count(*) AS n_train, count(*) - count(value) AS n_missing, fill_value,
       if(min(filled) = max(filled), 1, stddev_pop(filled)) AS divisor
FROM train
GROUP BY feature, fill_value
