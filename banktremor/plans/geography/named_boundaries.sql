SELECT geoid, regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS name, stusps, division
FROM boundaries
