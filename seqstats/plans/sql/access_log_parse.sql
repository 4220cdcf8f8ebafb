-- Host is the first whitespace field, bytes the last one as a strict 32-bit integer, else 0.
WITH f AS (
  SELECT file, "offset",
         string_split_regex(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') AS fs
  FROM access_log
  WHERE NOT regexp_full_match(line, '[ \t\n\v\f\r]+'))
SELECT file, "offset", fs[1] AS host,
       coalesce(CASE WHEN regexp_full_match(fs[-1], '[+-]?[0-9]+') THEN TRY_CAST(fs[-1] AS INTEGER) END, 0) AS bytes
FROM f
