-- Reading lines that are not empty after stripping characters up to U+0020.
SELECT file, "offset", line FROM readings WHERE NOT regexp_full_match(line, '[\x01-\x20]*')
