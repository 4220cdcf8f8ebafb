-- Non-blank reading lines whose second comma piece is not a strict 32-bit integer.
SELECT file, "offset", line
FROM readings
WHERE NOT regexp_full_match(line, '[\x01-\x20]*')
  AND (CASE WHEN regexp_full_match(coalesce(string_split(line, ',')[2], ''), '[+-]?[0-9]+')
            THEN TRY_CAST(string_split(line, ',')[2] AS INTEGER) END) IS NULL
