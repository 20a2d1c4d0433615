WITH trimmed AS (
    SELECT row_id, numemp, remark,
           regexp_replace(COLUMNS('^(stname|year|asset|netinc|dep|banks|nim)$'),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM fundamentals
), parsed AS (
    SELECT row_id, stname, numemp, remark,
           try_cast(regexp_extract(COLUMNS('^(year|asset|netinc|dep|banks|nim)$'),
                                   '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
    FROM trimmed
)
SELECT row_id,
       nullif(stname, '') AS stname,
       CASE WHEN year BETWEEN 1 AND 9999 AND year = floor(year) THEN try_cast(year AS INT) END AS year,
       CASE WHEN isfinite(asset) THEN asset END AS asset,
       CASE WHEN isfinite(netinc) THEN netinc END AS netinc,
       CASE WHEN isfinite(dep) THEN dep END AS dep,
       CASE WHEN isfinite(banks) THEN banks END AS banks,
       CASE WHEN isfinite(nim) THEN nim END AS nim,
       numemp, remark
FROM parsed
