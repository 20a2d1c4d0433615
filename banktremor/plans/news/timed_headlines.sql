WITH parts AS (
    SELECT *, regexp_extract(
        regexp_replace(date, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
        '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['day', 'time', 'sign', 'hours', 'minutes']) AS part
    FROM headlines
), offsets AS (
    SELECT *, coalesce(try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT), 0) AS offset_minutes
    FROM parts
)
SELECT headline_id, title, stock,
       CASE WHEN offset_minutes <= 18 * 60 AND part.day NOT LIKE '0000%' THEN
           try_cast(part.day || ' ' || coalesce(nullif(part.time, ''), '00:00:00') AS TIMESTAMP)
               - to_minutes(if(part.sign = '-', -offset_minutes, offset_minutes)) END AS published_at,
       published_at::DATE AS news_date,
       year(published_at)::INT AS year,
       list_filter(['bank run', 'fdic', 'fed', 'regional bank', 'regulation', 'sec', 'stress test'],
                   lambda keyword: contains(lower(title), keyword)) AS found
FROM offsets
