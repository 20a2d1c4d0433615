WITH trimmed AS (
    SELECT cert, name, regexp_replace(stname, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stname
    FROM institutions
)
SELECT * FROM trimmed WHERE stname <> ''
