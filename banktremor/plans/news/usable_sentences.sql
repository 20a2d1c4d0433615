WITH cleaned AS (
    SELECT * REPLACE (lower(regexp_replace(label, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS label)
    FROM labeled_sentences
)
SELECT * FROM cleaned WHERE label <> '' AND text <> ''
