-- Host means merged from per-file (sum, count) partials; equal to the plain mean.
WITH f AS (
  SELECT string_split_regex(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') AS fs
  FROM access_log
  WHERE NOT regexp_full_match(line, '[ \t\n\v\f\r]+')),
p AS (
  SELECT fs[1] AS host,
         coalesce(CASE WHEN regexp_full_match(fs[-1], '[+-]?[0-9]+') THEN TRY_CAST(fs[-1] AS INTEGER) END, 0) AS bytes
  FROM f)
SELECT host, CAST(sum(CAST(bytes AS BIGINT)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_bytes
FROM p GROUP BY host
