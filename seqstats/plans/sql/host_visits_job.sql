-- Visits per host: a request more than 1,800 seconds after the previous one starts a new visit.
WITH f AS (
  SELECT string_split_regex(regexp_replace(line, '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]+') AS fs,
         CAST(epoch(try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z')) AS BIGINT) AS t
  FROM access_log WHERE NOT regexp_full_match(line, '[ \t\n\v\f\r]+')),
p AS (
  SELECT fs[1] AS host, t,
         coalesce(CASE WHEN regexp_full_match(fs[-1], '[+-]?[0-9]+') THEN TRY_CAST(fs[-1] AS INTEGER) END, 0) AS bytes
  FROM f WHERE t IS NOT NULL),
g AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY host ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS fresh FROM p),
v AS (
  SELECT *, sum(fresh) OVER (PARTITION BY host ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT host, make_timestamp(min(t) * 1000000) AS visit_start, make_timestamp(max(t) * 1000000) AS visit_end,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM v GROUP BY host, visit
