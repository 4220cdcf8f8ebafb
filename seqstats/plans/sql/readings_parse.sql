-- Year text and integer temperature of every non-blank line of the checked readings.
SELECT file, "offset", string_split(line, ',')[1] AS year, CAST(string_split(line, ',')[2] AS INTEGER) AS temp
FROM readings_valid
WHERE NOT regexp_full_match(line, '[\x01-\x20]*')
