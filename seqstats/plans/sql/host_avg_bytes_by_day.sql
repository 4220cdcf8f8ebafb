-- Lines and mean response bytes per host and UTC day of the bracketed request time (NULL day without one).
WITH f AS (
  SELECT string_split_regex(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') AS fs,
         try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS t
  FROM access_log
  WHERE NOT regexp_full_match(line, '[ \t\n\v\f\r]+')),
p AS (
  SELECT fs[1] AS host,
         DATE '1970-01-01' + CAST(floor(epoch(t) / 86400) AS INTEGER) AS day,
         coalesce(CASE WHEN regexp_full_match(fs[-1], '[+-]?[0-9]+') THEN TRY_CAST(fs[-1] AS INTEGER) END, 0) AS bytes
  FROM f)
SELECT host, day, count(*) AS n, CAST(sum(CAST(bytes AS BIGINT)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_bytes
FROM p GROUP BY host, day
