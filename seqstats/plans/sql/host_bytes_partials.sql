-- Per-(file, host) byte totals and line counts.
WITH f AS (
  SELECT file, string_split_regex(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') AS fs
  FROM access_log
  WHERE NOT regexp_full_match(line, '[ \t\n\v\f\r]+')),
p AS (
  SELECT file, fs[1] AS host,
         coalesce(CASE WHEN regexp_full_match(fs[-1], '[+-]?[0-9]+') THEN TRY_CAST(fs[-1] AS INTEGER) END, 0) AS bytes
  FROM f)
SELECT file, host, CAST(sum(CAST(bytes AS BIGINT)) AS BIGINT) AS total, count(*) AS n
FROM p GROUP BY file, host
