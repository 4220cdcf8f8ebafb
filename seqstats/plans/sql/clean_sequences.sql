-- Item arrays after stripping characters up to U+0020, deleting commas and splitting at whitespace.
WITH c AS (SELECT file, "offset", replace(regexp_replace(line, '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g'), ',', '') AS t FROM sequences)
SELECT file, "offset",
       CASE WHEN regexp_full_match(t, '[ \t\n\v\f\r]+') THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(t, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') END AS items
FROM c
